from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from flowsift.operators import ocsf
from flowsift.operators.mapping import apply_mapping, nest_columns
from flowsift.operators.presets import Preset, build_flow_preset, preview_mapping
from flowsift.plans import ocsf as loads
from flowsift.queries.snapshot import read_flows
from flowsift.schemas import OCSF_EVENTS
from tests.builders import (
    time_at,
    collect_dicts,
    make_flow,
    collect_as_map,
    collect_sorted_tuples,
)


def test_events_match_ocsf_table_schema(make):
    assert (
        ocsf.to_ocsf(make.flows([])).schema.simpleString() == OCSF_EVENTS.simpleString()
    )


def test_all_null_flow_gets_current_time_and_non_null_structs(make):
    (event,) = collect_dicts(
        ocsf.to_ocsf(make.flows([{}]), product=ocsf.Product("Probe", "O'Vendor"))
    )
    assert abs(event["time"] / 1000 - datetime.now(UTC).timestamp()) < 600
    null_endpoint = {"ip": None, "port": None, "autonomous_system": {"number": None}}
    assert event["src_endpoint"] == event["dst_endpoint"] == null_endpoint
    assert event["metadata"]["product"]["vendor_name"] == "O'Vendor"
    assert (event["connection_info"]["direction"], event["raw_data"]) == (
        "Unknown",
        "{}",
    )


def test_flat_and_nested_events_are_equivalent(spark, odd_dir):
    flows = read_flows(spark, odd_dir).filter("ingestion_time IS NOT NULL")
    flat = build_flow_preset("batch").stages(flows).gold
    nested = ocsf.to_ocsf(flows, "batch")
    assert collect_dicts(nest_columns(flat).drop("raw_data")) == collect_dicts(
        nested.drop("raw_data")
    )


def test_consistency_check_reports_mismatched_label(make):
    events = ocsf.to_ocsf(make.flows([make_flow(), make_flow()]))
    mixed_events = events.union(events.limit(1).replace("Success", "Failure"))
    assert collect_as_map(
        ocsf.check_mapping_consistency(mixed_events), "status", "cnt"
    ) == {"Success": 2, "Failure": 1}


def test_batch_load_appends_unless_overwrite_is_set(make, warehouse):
    flows = make.flows(
        [make_flow(in_bytes=5), make_flow(src_ip="192.0.2.1", dst_ip="10.0.0.1")]
    )
    for overwrite, expected_count in ((False, 2), (False, 4), (True, 2)):
        checks = loads.load_ocsf_batch(warehouse, flows, overwrite=overwrite)
        assert collect_sorted_tuples(checks["ocsf_load_counts"]) == [
            ("netflow_ocsf (target)", expected_count),
            ("netflow_v9 (source)", 2),
        ]
    assert collect_sorted_tuples(checks["ocsf_load_directions"]) == [
        ("Inbound", 1, 100, 1),
        ("Outbound", 1, 5, 1),
    ]
    assert collect_sorted_tuples(checks["ocsf_load_largest"], "bytes_in") == [
        (5,),
        (100,),
    ]


def test_backfill_is_idempotent_and_overwrites_only_requested_days(make, warehouse):
    timestamps = [
        time_at(days=1, microseconds=-1),
        time_at(days=1),
        None,
        time_at(days=2),
    ]
    flows = make.flows(
        make_flow(src_ip="172.20.0.1", ingestion_time=ts) for ts in timestamps
    )
    target = loads.get_or_create_event_table(warehouse)
    day = time_at(days=1).date()
    loads.write_events(flows, target, run_time=time_at(days=1))
    for _ in range(2):
        daily_counts = loads.backfill_events(
            flows, target, day, day, run_time=time_at(days=1)
        )
        assert collect_sorted_tuples(
            daily_counts,
            "day",
            "reloaded",
            "source_rows",
            "target_rows",
            "outbound_events",
        ) == [
            (time_at(days=0).date(), False, 1, 1, 0),
            (day, True, 2, 2, 2),
            (time_at(days=2).date(), False, 1, 1, 0),
        ]


def test_backfill_rejects_table_not_partitioned_by_day(make, warehouse):
    unpartitioned = replace(warehouse, by_day=False)
    day = time_at().date()
    with pytest.raises(ValueError, match="not partitioned"):
        loads.backfill_events(
            make.flows([]), loads.get_or_create_event_table(unpartitioned), day, day
        )


@pytest.mark.parametrize(
    "fields",
    [
        [],
        [{"name": "a"}],
        [{"from": "src_ip"}],
        [{"name": "a", "from": "src_ip", "literal": 1}],
        [{"name": "a", "form": "src_ip"}],
        [{"name": "a", "literal": 1}, {"name": "a", "literal": 2}],
    ],
)
def test_mapping_rejects_invalid_field_list(make, fields):
    with pytest.raises(ValueError):
        apply_mapping(make.flows([]), fields)


def test_mapping_preserves_falsy_literals(make):
    fields = [
        {"name": f"c{n}", "literal": value} for n, value in enumerate([0, "", False])
    ]
    assert collect_sorted_tuples(apply_mapping(make.flows([make_flow()]), fields)) == [
        (0, "", False)
    ]


def test_preset_round_trips_through_json():
    assert Preset.from_json(build_flow_preset().to_json()) == build_flow_preset()


def test_stage_reads_configured_input(make):
    gold_fields = [{"name": "hop", "from": "next_hop"}]
    preset = replace(build_flow_preset(), gold=gold_fields, gold_input="netflow_v9")
    assert collect_sorted_tuples(
        preset.stages(make.flows([make_flow(next_hop="10.0.0.9")])).gold
    ) == [("10.0.0.9",)]
    with pytest.raises(ValueError, match="unknown input"):
        replace(preset, silver_input="network_activity")


def test_upsert_rewrites_only_affected_hour_partition(make, warehouse):
    def list_data_files():
        return set(
            Path(warehouse.location).glob("netflow_normalized/epoch_hour=*/*.parquet")
        )

    hourly_rows = [make_flow(ingestion_time=time_at(hours=hour)) for hour in range(4)]
    loads.upsert_silver(warehouse, make.flows(hourly_rows), build_flow_preset())
    files_before = list_data_files()
    silver = loads.upsert_silver(
        warehouse, make.flows([make_flow(in_bytes=101)]), build_flow_preset()
    )
    assert (
        len(files_before),
        len(files_before & list_data_files()),
        len(silver.read().columns),
    ) == (4, 3, 18)


def test_load_uses_preset_key_and_columns(make, warehouse):
    key_cols = ["ingestion_time", "src_ip"]
    gold_fields = [{"name": "size", "from": "in_bytes"}]
    preset = replace(
        build_flow_preset(),
        primary_key=key_cols,
        silver_key=key_cols,
        gold=gold_fields,
        gold_table="sizes",
    )
    flows = make.flows(
        [make_flow(dst_port=1, in_bytes=9), make_flow(dst_port=2, in_bytes=5)]
    )
    for _ in range(2):
        assert collect_dicts(loads.load_preset(warehouse, flows, preset)) == [
            {"size": 5}
        ]


def test_preview_shows_same_latest_rows_at_every_stage(spark, make):
    flows = make.flows(
        make_flow(src_port=n, ingestion_time=time_at(seconds=n // 2)) for n in range(6)
    )
    preview_mapping(flows, build_flow_preset(), rows=3, view_prefix="trial")
    port_cols = {
        "bronze": "src_port",
        "silver": "src_port",
        "gold": "src_endpoint__port",
    }
    for view, port_col in port_cols.items():
        assert collect_sorted_tuples(spark.table(f"trial_{view}"), port_col) == [
            (2,),
            (4,),
            (5,),
        ]


def test_upserts_are_order_independent_and_idempotent(make, warehouse):
    later = time_at(days=3)
    first = [
        make_flow(in_bytes=5),
        make_flow(ingestion_time=None, in_bytes=9),
        make_flow(ingestion_time=later),
    ]
    second = [
        make_flow(in_bytes=7, protocol_name="TCP"),
        make_flow(ingestion_time=None, in_bytes=None),
    ]
    for name, batches in (("one", [first, second, first]), ("other", [second, first])):
        target_warehouse = replace(
            warehouse, location=str(Path(warehouse.location, name))
        )
        for batch in batches:
            silver = loads.upsert_silver(
                target_warehouse, make.flows(batch), build_flow_preset()
            ).read()
        assert collect_sorted_tuples(silver, "ingestion_time", "in_bytes") == [
            (None, 9),
            (time_at(), 7),
            (later, 100),
        ]
