"""Data skew tests using groups too large for quadratic algorithms, with closed-form expected results."""

import re

import pytest
from pyspark.sql import functions as F

from flowsift.operators import dedupe, devices, graphs, outages, traps
from flowsift.schemas import TABLES
from flowsift.sources.tables import align_to_schema
from tests.builders import (
    LINK_OIDS,
    time_at,
    link_trap,
    get_physical_plan,
    collect_sorted_tuples,
)

NUM_ROWS = 60_000


@pytest.fixture
def generate(spark):
    """Return a factory for tables of NUM_ROWS rows whose columns are SQL expressions over `id`."""

    def build_table(name, **columns):
        select_exprs = (
            f"{expression} AS {column}" for column, expression in columns.items()
        )
        return align_to_schema(
            spark.range(NUM_ROWS, numPartitions=4).selectExpr(*select_exprs),
            TABLES[name],
        )

    return build_table


def test_deduplicates_flows_with_single_hot_key(generate):
    flows = generate("netflow_v9", ingestion_time="timestamp_seconds(id div 2)")
    assert collect_sorted_tuples(dedupe.drop_resent_flows(flows), "copies") == [
        (NUM_ROWS,)
    ]
    same_key_flows = generate("netflow_v9", in_bytes="id")
    assert collect_sorted_tuples(
        dedupe.dedupe_flows(same_key_flows), "in_bytes", "copies"
    ) == [(NUM_ROWS - 1, NUM_ROWS)]


def test_sessionization_splits_hot_connection_at_idle_gap(generate):
    start_expr = f"id * 100 + if(id < {NUM_ROWS // 3}, 0, 15000)"
    flows = generate("netflow_v9", flow_start_ms=start_expr, flow_end_ms=start_expr)
    assert collect_sorted_tuples(dedupe.sessionize_flows(flows), "records") == [
        (NUM_ROWS // 3,),
        (2 * NUM_ROWS // 3,),
    ]


def test_lag_percentiles_for_single_exporter_with_distinct_lags(generate):
    flows = generate(
        "netflow_v9", flow_end_ms="0", ingestion_time="timestamp_millis(id + 1)"
    )
    quality = devices.exporter_quality(flows)
    assert collect_sorted_tuples(quality, "median_lag_ms", "p99_lag_ms") == [
        (NUM_ROWS // 2, NUM_ROWS * 99 // 100)
    ]


def test_correlates_trap_storm_with_logs_from_single_device(generate):
    every_3_ms = "timestamp_millis(3 * id)"
    snmp_traps = generate(
        "snmp_traps", agent_address="'a'", trap_oid="id", ingestion_time=every_3_ms
    )
    event_logs = generate(
        "event_logs", source="'a'", message="id", ingestion_time=every_3_ms
    )

    trap_index = F.col("trap_oid").cast("long")
    logs_per_minute = F.lit(20_000)
    expected_log_count = (
        F.least(trap_index, logs_per_minute)
        + 1
        + F.least(NUM_ROWS - 1 - trap_index, logs_per_minute)
    )
    is_correct = (F.col("log_count") == expected_log_count) & (
        F.col("nearest_message") == F.col("trap_oid")
    )
    assert (
        traps.trap_log_correlation(snmp_traps, event_logs).filter(is_correct).count()
        == NUM_ROWS
    )


def test_detects_outages_on_continuously_flapping_link(generate):
    link_traps = generate(
        "snmp_traps",
        agent_address="'a'",
        trap_oid=f"if(id % 3 = 2, '{LINK_OIDS['up']}', '{LINK_OIDS['down']}')",
        varbinds="""'{"ifIndex": 1}'""",
        ingestion_time="timestamp_seconds(id)",
    )
    outage_counts = (
        traps.link_outages(link_traps).groupBy("outage_seconds", "flapping").count()
    )
    assert collect_sorted_tuples(outage_counts) == [
        (2, False, 1),
        (2, True, NUM_ROWS // 3 - 1),
    ]


def test_outage_impact_bounds_partition_size_for_high_volume_senders(
    make, generate, monkeypatch
):
    monkeypatch.setattr(outages, "_ROWS_PER_TASK", 1000, raising=False)
    # The 200 senders take one-second slots in round-robin order, sending ten flows per slot.
    flows = generate(
        "netflow_v9",
        src_ip="id div 10 % 200",
        agent_host="'10.9.9.9'",
        input_snmp="1",
        ingestion_time=f"timestamp_seconds({int(time_at().timestamp())} + id div 10)",
    )
    outage_intervals = [(1210, 1215), (2030, 2180), (3000, 3300), (5950,)]
    link_traps = [
        link_trap(state, time_at(seconds=n))
        for interval in outage_intervals
        for state, n in zip(LINK_OIDS, interval)
    ]
    impact = outages.outage_impact(make.traps(link_traps), flows)
    partition_counts = re.findall(
        r"hashpartitioning\(src_ip.*, (\d+)\)", get_physical_plan(impact)
    )
    assert min(map(int, partition_counts)) >= NUM_ROWS // 1000
    assert collect_sorted_tuples(impact, "senders", "silent_senders") == [
        (200, n) for n in (0, 50, 150, 195)
    ]


def test_star_graph_forms_one_admin_access_group(generate):
    flows = generate(
        "netflow_v9", src_ip="'10.9'", dst_ip="concat('10.1.', id)", dst_port="22"
    )
    groups = (
        graphs.admin_access_groups(flows)
        .groupBy("group_id", "group_size")
        .max("neighbours")
    )
    assert collect_sorted_tuples(groups) == [("10.1.0", NUM_ROWS + 1, NUM_ROWS)]
