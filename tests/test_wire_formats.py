"""Tests for NetFlow v5 and syslog parsing. Valid and malformed inputs are synthetic."""

import json
import re
from datetime import UTC, datetime

from flowsift.plans import ingest
from flowsift.queries import ingest as queries
from flowsift.sources import netflow_v5, syslog
from tests.builders import (
    BASE_TIME,
    collect_dicts,
    collect_as_map,
    read_snapshot_rows,
    collect_sorted_tuples,
    make_v5_packet,
    make_v5_record,
)

SD_ELEMENT_PATTERN = re.compile(
    r'\[([^ =\]"]+)((?: [^ =\]"]+="(?:[^"\\\]]|\\.)*")*)\]', re.S
)
SD_PARAM_PATTERN = re.compile(r' ([^=]+)="((?:[^"\\]|\\.)*)"', re.S)
HEADER_FIELDS = ("hostname", "app_name", "proc_id", "msg_id")


def make_packets_df(make, *datagrams):
    rows = [
        {
            "packet_id": n,
            "received_at": BASE_TIME,
            "agent_host": "10.9.9.9",
            "packet": datagram,
        }
        for n, datagram in enumerate(datagrams)
    ]
    return make.table("netflow_packets", rows)


def parse(make, *lines):
    frames_df = make.table(
        "syslog_frames", [{"frame_id": n, "line": line} for n, line in enumerate(lines)]
    )
    return collect_dicts(syslog.parse_syslog(frames_df).orderBy("frame_id"))


def reference_parse_syslog(line):
    """Parse a syslog line into column values, or return None if it is not valid RFC 5424."""
    *header, remainder = re.sub(r"^[0-9]+ ", "", line).split(" ", 6)
    priority_match = (
        len(header) == 6 and all(header) and re.fullmatch(r"<([0-9]{1,3})>1", header[0])
    )
    if not priority_match or int(priority_match[1]) > 191:
        return None
    elements = {}
    while element_match := SD_ELEMENT_PATTERN.match(remainder):
        params = SD_PARAM_PATTERN.findall(element_match[2])
        elements[element_match[1]] = {
            name: re.sub(r'\\(["\\\]])', r"\1", value) for name, value in params
        }
        remainder = remainder[element_match.end() :]
    if not (
        message_match := re.fullmatch(
            "(?: (.*))?" if elements else "-(?: (.*))?", remainder, re.S
        )
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(header[1])
    except ValueError:
        timestamp = None
    return {
        **dict(zip(("facility", "severity"), divmod(int(priority_match[1]), 8))),
        **{
            name: "" if value == "-" else value
            for name, value in zip(HEADER_FIELDS, header[2:])
        },
        "message": (message_match[1] or "").removeprefix("\N{BOM}"),
        "structured_data": elements or None,
        "event_timestamp": timestamp,
    }


def test_decodes_known_v5_datagram(make):
    datagram = bytes.fromhex(
        "0005 0001 000F4240 65920080 00000000 00000000 00 00 0000"
        "0A01010A 08080808 00000000 0001 0002 00000002 00000078 000F1B30 000F210C"
        "9C40 0035 00 00 11 00 0000 0000 00 00 0000"
    )
    expected = {
        "src_ip": "10.1.1.10",
        "dst_ip": "8.8.8.8",
        "src_port": 40000,
        "dst_port": 53,
        "protocol_name": "udp",
        "in_packets": 2,
        "in_bytes": 120,
        "flow_start_ms": 1704067190000,
        "flow_duration_ms": 1500,
    }
    (decoded,) = collect_dicts(
        netflow_v5.decode_netflow_v5(make_packets_df(make, datagram)).select(*expected)
    )
    assert decoded == expected


def test_decodes_flow_spanning_uptime_counter_wraparound(make):
    record = make_v5_record(size=2**32 - 1, first=2**32 - 400, last=150)
    datagram = make_v5_packet(record, uptime=100, seconds=9)
    flows_df = netflow_v5.decode_netflow_v5(make_packets_df(make, datagram))
    assert collect_sorted_tuples(
        flows_df, "in_bytes", "flow_start_ms", "flow_end_ms"
    ) == [(2**32 - 1, 8501, 9051)]


def test_load_packets_quarantines_malformed_and_stores_valid_datagrams(make, warehouse):
    two_record_packet = make_v5_packet(make_v5_record(), make_v5_record())
    malformed_packets = [
        two_record_packet[:23],
        make_v5_packet(version=9),
        make_v5_packet(*[make_v5_record()] * 31),
        two_record_packet[:-1],
    ]
    ingest.load_packets(
        warehouse,
        make_packets_df(
            make, *malformed_packets, two_record_packet + b"padding", make_v5_packet()
        ),
    )
    assert collect_as_map(
        warehouse.table("packet_quarantine").read(), "packet_id", "reason"
    ) == {
        0: "short_header",
        1: "wrong_version",
        2: "too_many_records",
        3: "truncated_records",
    }
    assert warehouse.table("netflow_v9").read().count() == 2


def test_syslog_parser_matches_reference_implementation(spark, data_dir, warehouse):
    lines = {
        row["frame_id"]: row["line"]
        for row in read_snapshot_rows(data_dir, "syslog_frames")
    }
    rows = collect_dicts(queries.parse_syslog(spark, data_dir, warehouse.location))
    assert len(rows) == len(lines) == warehouse.table("event_logs").read().count()
    null_fields = dict.fromkeys(
        [*HEADER_FIELDS, "severity_name", "structured_data", "event_timestamp"]
    )
    for row in rows:
        line = lines[row["frame_id"]]
        expected = reference_parse_syslog(line)
        assert row["parsed"] == bool(expected), line
        expected = expected or null_fields | {"message": line}
        row["structured_data"] = row["structured_data"] and json.loads(
            row["structured_data"]
        )
        assert {name: row[name] for name in expected} == expected, line


def test_priority_maps_to_facility_and_severity_names(make):
    rows = parse(
        make, *(f"<{priority}>1 - - - - - -" for priority in (0, 86, 127, 187))
    )
    assert [(row["facility_name"], row["severity_name"]) for row in rows] == [
        ("kern", "emerg"),
        ("authpriv", "info"),
        ("clock", "debug"),
        ("local7", "err"),
    ]


def test_parses_only_valid_rfc5424_timestamps(make):
    expected_timestamps = {
        "2024-01-17T05:30:00.000001+05:30": datetime(2024, 1, 17, 0, 0, 0, 1, UTC),
        "2024-01-17T00:00:00-23:59": datetime(2024, 1, 17, 23, 59, tzinfo=UTC),
        "2024-01-17T00:00:00-00:30": datetime(2024, 1, 17, 0, 30, tzinfo=UTC),
        "2024-01-17T00:00:00": None,
        "2024-01-17t00:00:00z": None,
        "2024-01-17T00:00:60Z": None,
        "2024-01-17T24:00:00Z": None,
        "2024-02-30T00:00:00Z": None,
        "2024-01-17T00:00:00.1234567Z": None,
        "0000-01-01T00:00:00Z": None,
        "9999-12-31T23:59:59-01:00": None,
    }
    rows = parse(make, *(f"<1>1 {text} - - - - -" for text in expected_timestamps))
    assert [row["event_timestamp"] for row in rows] == list(
        expected_timestamps.values()
    )
    assert all(row["parsed"] for row in rows)


def test_parses_long_lines_without_truncation(make):
    message = "word\n" * 100_000
    elements = "".join(f'[e{n} v="x"]' for n in range(3000))
    (row,) = parse(
        make, '<1>1 - - - - - [long v="' + r"\"" * 50_000 + f'"]{elements} {message}'
    )
    structured_data = json.loads(row["structured_data"])
    assert (row["message"], len(structured_data), structured_data["long"]) == (
        message,
        3001,
        {"v": '"' * 50_000},
    )
