"""Tests for collector payload ingestion. All payloads, including malformed ones, are synthetic."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowsift.operators import metrics, routing
from flowsift.operators.records import from_json_records
from flowsift.plans import exports, ingest
from flowsift.queries import ingest as queries
from flowsift.queries.snapshot import read_flows, read_posts
from flowsift.schemas import FLOWS
from flowsift.sources import files, landing
from tests.builders import (
    BASE_TIME,
    collect_dicts,
    collect_as_map,
    make_metric,
    make_payload,
    read_snapshot_rows,
    collect_sorted_tuples,
    write_snapshot,
)
from tests.odd_snapshot import MALFORMED_BODIES


def read_reference_metrics(data_dir):
    """Parse a snapshot's metrics with Python's `json` module, keyed by payload ID and metric index."""
    metrics_by_key = {}
    for row in read_snapshot_rows(data_dir, "collector_payloads"):
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        match body:
            case {"metrics": [*items]} | [*items]:
                pass
            case _:
                items = [body]
        metrics_by_key |= {
            (row["payload_id"], index): item for index, item in enumerate(items)
        }
    return metrics_by_key


def get_dict_field(item, name):
    return (
        item[name]
        if isinstance(item, dict) and isinstance(item.get(name), dict)
        else {}
    )


def collect_json_by_metric_key(df, column):
    return {
        (row["payload_id"], row["metric_no"]): json.loads(row[column])
        for row in collect_dicts(df)
    }


def test_extracted_metrics_match_reference_parser(spark, data_dir):
    assert collect_json_by_metric_key(
        queries.unwrap_metrics(spark, data_dir), "metric"
    ) == read_reference_metrics(data_dir)


def test_rejects_bodies_that_are_not_a_single_json_value(make):
    invalid_bodies = [
        *MALFORMED_BODIES,
        "NaN",
        "[1,]",
        "01",
        '"a\tb"',
        "1]",
        "{} // note",
    ]
    posts = make.posts(*invalid_bodies, " {}\n", "null")
    assert collect_sorted_tuples(metrics.rejected_payloads(posts), "body") == [
        (body,) for body in sorted(invalid_bodies)
    ]


def test_duplicate_json_keys_use_last_value(make):
    body = (
        '{"tags":{},"tags":{"telemetry_type":"netflow"},"fields":{"src":"a","src":"b"}}'
    )
    assert collect_sorted_tuples(
        routing.normalize_netflow(make.posts(body)), "src_ip"
    ) == [("b",)]


def test_integer_fields_are_cast_or_rejected(make):
    valid_cases = {
        80: 80,
        "+007": 7,
        12.7: 12,
        -0.9: 0,
        2147483647.9: 2**31 - 1,
        None: None,
    }
    invalid_values = [
        "",
        " 7",
        "7\n",
        "1.5",
        "1E3",
        "--1",
        True,
        [],
        {},
        2**31,
        "2147483648",
        1e300,
    ]
    values = [*valid_cases, *invalid_values]
    posts = make.posts([make_metric("netflow", src_port=value) for value in values])

    ports = collect_as_map(routing.normalize_netflow(posts), "metric_no", "src_port")
    assert ports == dict(enumerate(valid_cases.values()))
    rejects = routing.ingest_rejects(routing.route_metrics(posts))
    assert collect_as_map(rejects, "metric_no", "bad_field") == dict.fromkeys(
        range(len(valid_cases), len(values)), "src_port"
    )


def test_trap_normalization_preserves_varbinds_and_prefers_tags(spark, data_dir):
    def coalesce_to_string(*values):
        first_non_null = next((value for value in values if value is not None), "")
        compact_json = json.dumps(
            first_non_null, separators=(",", ":"), ensure_ascii=False
        )
        return first_non_null if isinstance(first_non_null, str) else compact_json

    source_traps = {
        metric_key: (get_dict_field(item, "tags"), get_dict_field(item, "fields"))
        for metric_key, item in read_reference_metrics(data_dir).items()
        if get_dict_field(item, "tags").get("telemetry_type") == "snmp_trap"
    }
    traps = collect_dicts(queries.normalize_snmp_traps(spark, data_dir))
    assert sorted((trap["payload_id"], trap["metric_no"]) for trap in traps) == sorted(
        source_traps
    )
    for trap in traps:
        tags, fields = source_traps[trap["payload_id"], trap["metric_no"]]
        varbinds = {
            key: value for key, value in fields.items() if key != "ingestion_time"
        }
        assert (json.loads(trap["varbinds"]), trap["varbind_count"]) == (
            varbinds,
            len(varbinds),
        )
        for name in ("oid", "name"):
            assert trap[f"trap_{name}"] == coalesce_to_string(
                tags.get(name), fields.get(name)
            )
        for name in ("community", "version", "host", "source"):
            assert trap[name] == coalesce_to_string(tags.get(name))
        assert trap["trap_type"] == coalesce_to_string(tags.get("type"))
        assert trap["agent_address"] == trap["source"]


def test_archive_only_adds_default_tags_and_ingestion_time(spark, data_dir, tmp_path):
    exports.archive_metrics(
        read_posts(spark, data_dir), str(tmp_path), {"collector": "c9"}, 150
    )

    archived = exports.read_archive(spark, str(tmp_path))
    actual = collect_json_by_metric_key(
        archived.withColumn("metric", F.to_json("metric")), "metric"
    )
    source_metrics = {
        key: item
        for key, item in read_reference_metrics(data_dir).items()
        if isinstance(item, dict)
    }
    assert actual.keys() == source_metrics.keys()
    for metric_key, item in source_metrics.items():
        tags = get_dict_field(item, "tags")
        ingestion_time = actual[metric_key]["fields"]["ingestion_time"]
        assert actual[metric_key] == item | {
            "tags": tags
            | ({"collector": "c9"} if tags.get("collector") is None else {}),
            "fields": get_dict_field(item, "fields")
            | {"ingestion_time": ingestion_time},
        }
    assert (
        max(file.read_bytes().count(b"\n") for file in tmp_path.glob("part-*")) == 150
    )


def test_enrichment_fills_only_missing_and_null_tags(spark, tmp_path):
    metric = {
        "tags": {"collector": None, "environment": 0},
        "fields": {"ingestion_time": 1},
    }
    snapshot = write_snapshot(
        tmp_path, collector_payloads=[make_payload(7, [metric, "no object"])]
    )
    assert collect_json_by_metric_key(
        queries.stamp_metrics(spark, snapshot), "metric"
    ) == {
        (7, 0): {
            "tags": {"collector": "agent", "environment": 0},
            "fields": {"ingestion_time": "2024-01-17T00:00:00.000Z"},
        }
    }


def test_json_records_round_trip(spark, data_dir, tmp_path):
    flows = read_flows(spark, data_dir)
    restored = from_json_records(exports.export_records(flows, str(tmp_path)), FLOWS)
    assert collect_sorted_tuples(restored) == collect_sorted_tuples(flows)


def test_payloads_round_trip_through_landing_zone(spark, odd_dir, tmp_path):
    posts = read_posts(spark, odd_dir)
    landing.write_payloads(posts, str(tmp_path))
    assert {file.suffix for file in tmp_path.glob("part-*")} == {".json", ".gz"}
    assert collect_sorted_tuples(
        landing.read_payloads(spark, str(tmp_path))
    ) == collect_sorted_tuples(posts)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_ingest_routes_each_metric_to_one_destination(warehouse, inbox):
    valid_metric = make_metric("netflow", src="10.0.0.1", in_bytes=7)
    invalid_metric = make_metric("netflow", dst_port="https")
    (inbox / "a.json").write_text(
        json.dumps(
            {"metrics": [valid_metric, invalid_metric, make_metric("cpu")]}, indent=2
        )
    )
    log_and_trap_body = json.dumps(
        [make_metric("syslog", message="up"), make_metric("snmp_trap")]
    )
    (inbox / "b.json.gz").write_bytes(gzip.compress(log_and_trap_body.encode()))
    (inbox / "c.json").write_text('{"metrics": [')

    counts = ingest.ingest_batch(warehouse, str(inbox), layout="bodies")

    assert counts == ingest.IngestCounts(received=4, sent=3, errors=1)
    assert collect_sorted_tuples(
        ingest.read_ingest_ledger(warehouse), "destination", "records", "total_bytes"
    ) == [
        ("bad_value", 1, None),
        ("event_logs", 1, None),
        ("invalid_json", 1, None),
        ("netflow_v9", 1, 7),
        ("snmp_traps", 1, None),
        ("unrouted", 1, None),
    ]
    flows = (
        warehouse.table("netflow_v9")
        .read()
        .select("src_ip", "dst_ip", "dst_port", "next_hop")
    )
    assert collect_sorted_tuples(flows) == [("10.0.0.1", "", None, None)]
    text_by_reason = collect_as_map(
        warehouse.table("ingest_quarantine").read(), "reason", "original_text"
    )
    assert (
        json.loads(text_by_reason["bad_value"]),
        text_by_reason["invalid_json"],
    ) == (invalid_metric, '{"metrics": [')


def test_truncated_envelope_is_quarantined(warehouse, inbox):
    envelope = json.dumps(
        {"payload_id": 1, "received_at": BASE_TIME.isoformat(), "body": "[]"}
    )
    (inbox / "spool.json").write_text(f"{envelope}\n{envelope[:30]}")
    ingest.ingest_batch(warehouse, str(inbox))
    quarantine = warehouse.table("ingest_quarantine").read()
    assert collect_sorted_tuples(quarantine, "reason", "original_text") == [
        ("invalid_json", envelope[:30])
    ]


@pytest.mark.parametrize(
    "step", ["touch", "move_data"], ids=["while writing", "while publishing"]
)
def test_retry_after_failed_ingest_writes_each_row_exactly_once(
    make, warehouse, tmp_path, monkeypatch, step
):
    def fail_on_event_logs(spark, path, *args):
        if "event_logs" in path:
            raise OSError("lost the connection")
        original_fn(spark, path, *args)

    landing_dir = str(tmp_path / "inbox")
    original_fn = getattr(files, step)
    posts = make.posts(
        [make_metric("netflow"), make_metric("syslog"), make_metric("cpu")], "{"
    )
    landing.write_payloads(posts, landing_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, step, fail_on_event_logs)
        ingest.ingest_batch(warehouse, landing_dir)
    assert ingest.ingest_batch(warehouse, landing_dir) == (2, 2, 0)
    assert collect_sorted_tuples(
        ingest.read_ingest_ledger(warehouse), "destination", "records"
    ) == [
        (name, 1) for name in ("event_logs", "invalid_json", "netflow_v9", "unrouted")
    ]


def test_rejects_double_that_overflows_int64(make):
    posts = make.posts(
        [make_metric("netflow", in_bytes=size) for size in (2.0**63, 2**63 - 1)]
    )
    assert collect_sorted_tuples(
        routing.normalize_netflow(posts), "metric_no", "in_bytes"
    ) == [(1, 2**63 - 1)]


def test_export_writes_gzipped_json_lines_unless_compression_is_disabled(
    make, tmp_path
):
    flows = make.flows(
        {"src_port": port, "host": "collector"} for port in range(500)
    ).coalesce(1)
    exports.export_records(flows, str(tmp_path / "packed"))
    (compressed,) = [file.read_bytes() for file in tmp_path.glob("packed/part-*.gz")]
    exports.export_records(flows, str(tmp_path / "plain"), "none", records_per_file=200)
    uncompressed_parts = [
        file.read_bytes() for file in sorted(tmp_path.glob("plain/part-*"))
    ]
    assert [part.count(b"\n") for part in uncompressed_parts] == [200, 200, 100]
    assert gzip.decompress(compressed) == b"".join(uncompressed_parts)
    assert 5 * len(compressed) < sum(map(len, uncompressed_parts))
