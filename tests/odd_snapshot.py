"""Generate an edge-case snapshot. All data, including the corrupted text, is synthetic.

Values are sampled from small sets so that ties, duplicates and exact boundary values are common.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from flowsift.schemas import CONVERSATION_KEY, RISK_LABELS
from tests.builders import (
    LINK_OIDS,
    time_at,
    make_flow,
    make_metric,
    make_payload,
    make_v5_packet,
    make_v5_record,
)

INTERNAL_ADDRESSES = [
    "10.0.0.5",
    "10.0.0.53",
    "10.0.1.7",
    "192.168.1.1",
    "172.16.0.9",
    "172.20.3.4",
    "10.0",
]
EXTERNAL_ADDRESSES = [
    "203.0.113.9",
    "172.217.1.1",
    "172.32.0.1",
    "2001:DB8::1",
    " 10.0.0.5",
    "010.0.0.5",
]
ADDRESSES = [
    *INTERNAL_ADDRESSES,
    *EXTERNAL_ADDRESSES,
    "10.0.0.5\n",
    "10.0.0.256",
    "",
    None,
]
DEVICES = ["10.9.0.1", "10.9.0.1", "10.9.0.2", "", None]
PORTS = [0, 22, 53, 53, 80, 137, 443, 443, 445, 853, 5353, 8443, 70000, -1, None]
SIZES = [0, 1, 199, 200, 201, 131072, 5_000_000, 10_000_000, 2**33, -300, None]
INTEGERS = [1, 80, "443", "+7", "-0", 12.7, -0.5, 1e3, 2**31, None, None]
INVALID_INTEGERS = [
    "",
    " 7",
    "7\n",
    "1.5",
    "1E3",
    "https",
    "٣",
    True,
    [1],
    {"a": 1},
    2**63,
]
MALFORMED_BODIES = [
    "",
    " ",
    "{",
    '{"a":1} x',
    "{}\n{}",
    "1,2",
    "1],[2",
    "{'a':1}",
    "a=b",
]
EDGE_CASE_BODIES = [
    "null",
    "42",
    '"ok"',
    "[]",
    "{}",
    '{"metrics":null}',
    '{"metrics":[null,7,[]]}',
]


def generate_tables() -> dict[str, list[dict]]:
    """Return the generated rows for each table, keyed by table name."""
    rng = Random(7)
    flows = _flows(rng)
    return {
        "netflow_v9": flows,
        "event_logs": _generate_logs(rng),
        "snmp_traps": _generate_traps(rng),
        "collector_payloads": _generate_payloads(rng),
        "netflow_packets": _generate_packets(rng),
        "syslog_frames": _generate_syslog_frames(rng),
        "conversation_labels": _generate_labels(rng, flows),
    }


def _random_time(rng: Random) -> datetime:
    """Return a timestamp within 1 microsecond of a 30-second boundary near one of a few base times."""
    hours = rng.choice([0, 6, 30, 120, 144, 168, 192, 330, 335, 335.5, 336])
    return time_at(
        hours=hours, seconds=30 * rng.randint(-12, 12), microseconds=rng.randint(-1, 1)
    )


def _random_nullable_time(rng: Random) -> datetime | None:
    return _random_time(rng) if rng.random() > 0.04 else None


def _flows(rng: Random) -> list[dict]:
    choice = rng.choice

    def make_random_flow(**overrides) -> dict:
        start_ms = 1_705_449_600_000 + 15_000 * rng.randint(0, 60) + rng.randint(0, 1)
        duration_ms = choice(
            [0, 0, 1, 15_000, 60_000, 300_000, 3_600_000, 3_600_001, -5]
        )
        flow = make_flow(
            src_ip=choice(ADDRESSES),
            dst_ip=choice(ADDRESSES),
            src_port=choice([40000, 40001, 65536, None]),
            dst_port=choice(PORTS),
            protocol=choice([6, 6, 17, None]),
            protocol_name=choice(["tcp", "tcp", "TCP", "udp", "", None]),
            in_bytes=choice(SIZES),
            in_packets=choice([0, 1, 9, None]),
            flow_duration_ms=duration_ms,
            src_as=choice([64512, None]),
            output_snmp=choice([1, 2, None]),
            tcp_flags=choice([2, 18, 27, None]),
            agent_host=choice(DEVICES),
            flow_start_ms=choice([start_ms] * 9 + [None]),
            flow_end_ms=start_ms + duration_ms,
            ingestion_time=_random_nullable_time(rng),
            host=choice(['quote " and \\', "tab\tü", None]),
        )
        return flow | overrides

    rows = [make_random_flow() for _ in range(1500)] + [{}, {}]
    for src_ip, n_ports in [
        ("10.0.0.5", 120),
        ("203.0.113.9", 60),
        ("10.0", 25),
        (None, 70),
    ]:
        rows += [
            make_random_flow(
                src_ip=src_ip,
                dst_port=1000 + offset,
                ingestion_time=time_at(seconds=5 * offset),
            )
            for offset in range(n_ports)
        ]
    host_scan = {
        "src_ip": "10.0.1.7",
        "dst_port": 22,
        "ingestion_time": time_at(hours=30),
    }
    rows += [
        make_random_flow(dst_ip=f"10.3.0.{host}", **host_scan) for host in range(25)
    ]
    rows += [
        make_flow(src_port=n, dst_port=9001, flow_start_ms=60_000 * n + n % 3)
        for n in range(12)
    ]
    rows += [
        make_flow(ingestion_time=time_at(hours=30), dst_port=choice(PORTS))
        for _ in range(400)
    ]
    for start_ms in rng.choices(range(-300_000, 900_000, 5_000), k=60):
        duration_ms = choice([0, 5_000, 9_999, 40_000])
        rows.append(
            make_flow(
                flow_start_ms=start_ms,
                flow_end_ms=start_ms + duration_ms,
                in_bytes=choice(SIZES),
            )
        )
    rows += [
        make_random_flow(src_port=choice([53, 443]), dst_port=40000) for _ in range(100)
    ]
    for original in rng.sample(rows, 150):
        rows += [
            original,
            original | {"in_bytes": choice(SIZES), "protocol_name": choice(["a", "B"])},
        ]
        if ingestion_time := original.get("ingestion_time"):
            for delay in (300, 600, 900.000001):
                rows.append(
                    original
                    | {"ingestion_time": ingestion_time + timedelta(seconds=delay)}
                )
    rng.shuffle(rows)
    return rows


def _generate_logs(rng: Random) -> list[dict]:
    messages = [
        "drop 10.0.0.5:80 from 10.0.0.5.",
        "lease 10.0.0.53",
        "seen .10.0.0.5 and v10.0...",
        "peer 203.0.113.9...\nsecond line",
        "Zürich",
        "",
        None,
    ]
    burst = {"source": DEVICES[0], "ingestion_time": time_at(hours=50)}
    return [burst | {"msg_id": msg_id} for msg_id in ("B", "A", None) * 50] + [
        {
            "severity": rng.choice([0, 3, 4, 7, None]),
            "severity_name": rng.choice(["err", "ERR", " err", "", None]),
            "hostname": rng.choice(["sw-1", "SW-1", None]),
            "message": rng.choice(messages),
            "event_timestamp": _random_nullable_time(rng),
            "ingestion_time": _random_nullable_time(rng),
            "source": rng.choice(DEVICES),
        }
        for _ in range(900)
    ]


def _generate_traps(rng: Random) -> list[dict]:
    if_indexes = [1, 1, 1, "1", "01", 2, 2, 2**31, 1.5, "x", True, None]
    varbinds = [json.dumps({"ifIndex": if_index}) for if_index in if_indexes]
    varbinds += ['{"ifIndex": 1', '{"ifIndex": 1} x', "{}", "", None]
    rows = [
        {
            "trap_oid": rng.choice([*LINK_OIDS.values()] * 3 + [".1.3.6.1.4", None]),
            "trap_name": rng.choice(["linkDown", "", None]),
            "agent_address": rng.choice(DEVICES),
            "varbinds": rng.choice(varbinds),
            "trap_timestamp": rng.choice([0, 3000, 10**8, 2**32 - 9, 2**32, -1, None]),
            "ingestion_time": _random_nullable_time(rng),
        }
        for _ in range(1500)
    ]
    return rows + rows[:100]


def _generate_payloads(rng: Random) -> list[dict]:
    def sample_fields(**choices: list) -> dict:
        return {key: rng.choice(choices[key]) for key in choices if rng.random() < 0.8}

    def make_random_metric():
        texts = ["a", "10.0.0.5", "", 5, None, [1, "é"]]
        integers = INTEGERS * 8 + INVALID_INTEGERS
        metric_name = rng.choice(
            ["netflow", "syslog", "snmp_trap"] * 3 + ["NetFlow", 7, None]
        )
        tags = sample_fields(
            source=texts, host=texts, hostname=texts, oid=texts, collector=texts
        )
        fields = sample_fields(
            **dict.fromkeys(
                ["src", "dst", "hostname", "message", "oid", "ingestion_time"], texts
            ),
            **dict.fromkeys(
                ["src_port", "dst_port", "in_bytes", "in_packets"], integers
            ),
            **dict.fromkeys(
                ["severity_code", "facility_code", "protocol_number"], integers
            ),
            protocol=["tcp", "UDP", " tcp", "vrrp", "vrrp", None, 6],
        )
        metric = make_metric(metric_name, tags, **fields)
        return rng.choice(
            [metric] * 12 + [metric | {"fields": 3}, metric | {"tags": None}, "ok"]
        )

    bodies = MALFORMED_BODIES + EDGE_CASE_BODIES
    for _ in range(80):
        batch = [make_random_metric() for _ in range(rng.randint(1, 6))]
        payload = rng.choice([{"metrics": batch}, batch, batch[0]])
        bodies.append(json.dumps(payload, indent=rng.choice([None, 2])))
    encodings = ["gzip", "identity", None]
    return [
        make_payload(
            n,
            body,
            received_at=_random_time(rng),
            content_encoding=rng.choice(encodings),
        )
        for n, body in enumerate(bodies + bodies[-5:])
    ]


def _generate_packets(rng: Random) -> list[dict]:
    def sample_counter() -> int:
        return rng.choice([0, 1, 5000, 2**31 - 1, 2**31, 2**32 - 1])

    def make_random_packet() -> bytes:
        records = [
            make_v5_record(
                size=sample_counter(),
                first=sample_counter(),
                last=sample_counter(),
                protocol=protocol,
            )
            for protocol in rng.choices([1, 6, 17, 255], k=rng.choice([0, 1, 2, 30]))
        ]
        sequence = rng.choice([0, 1, 2, 30, 1_000_001, 1_000_002, 2**32 - 1])
        time_fields = {"uptime": sample_counter(), "seconds": rng.randint(0, 20)}
        return make_v5_packet(
            *records, sequence=sequence, engine=rng.randint(0, 1), **time_fields
        )

    valid = [make_random_packet() for _ in range(120)]
    malformed = [b"", b"\x00\x05", make_v5_packet(version=9), make_v5_packet(count=1)]
    malformed.append(make_v5_packet(*[make_v5_record()] * 31))
    datagrams = (
        valid + valid[:30] + [packet + b"\x00" for packet in valid[:30]] + malformed
    )
    return [
        {
            "packet_id": n,
            "received_at": _random_time(rng),
            "agent_host": DEVICES[n % 3],
            "packet": datagram,
        }
        for n, datagram in enumerate(datagrams)
    ]


def _generate_syslog_frames(rng: Random) -> list[dict]:
    segment_choices = [
        ["", "", "12 ", "0 "],
        [
            "<0>1 ",
            "<34>1 ",
            "<191>1 ",
            "<007>1 ",
            "<13>1 ",
            "<192>1 ",
            "<13>2 ",
            "<>1 ",
        ],
        [
            "- ",
            "2024-01-17T08:05:09Z ",
            "2024-02-29T23:59:59.5-03:30 ",
            "2023-02-29T00:00:00Z ",
        ],
        [
            "sw-1 app 7 ID ",
            "- - - - ",
            "é\t - [x] <1> ",
            "sw-1 app 7 ID ",
            "sw-1  app 7 ",
        ],
        [
            "-",
            "-",
            "[a]",
            '[a b="1" c=""][d@1 e="\\"\\]\\\\\\n"]',
            '[a b="1" b="[x y=\\"2"]',
            "[a",
        ],
        ["", " ", " text", " \ufeff\ufefftwo\nlines\n", ' [not="data"]', "x"],
    ]
    lines = ["", "keepalive"] + [
        "".join(map(rng.choice, segment_choices)) for _ in range(400)
    ]
    return [
        {
            "frame_id": n,
            "received_at": _random_time(rng),
            "source": DEVICES[0],
            "line": line,
        }
        for n, line in enumerate(lines)
    ]


def _generate_labels(rng: Random, flows: list[dict]) -> list[dict]:
    return [
        {column: flow.get(column) for column in CONVERSATION_KEY}
        | {"label_id": n, "labeled_at": _random_time(rng)}
        | {"risk_label": rng.choice([*RISK_LABELS, None])}
        for n, flow in enumerate(rng.choices(flows, k=300))
    ]
