"""Tests for physical plan properties that determine whether a query scales."""

import re
from pathlib import Path

import pytest

from flowsift.operators import graphs
from flowsift.queries.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain(name: str, scale: str = "sf0.01") -> str:
        QUERIES[name](spark, str(Path(sample_dir).with_name(scale))).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def parse_scanned_columns(plan_text: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_text))
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "normalize_netflow",
        "normalize_syslog",
        "normalize_snmp_traps",
        "decode_netflow_v5",
        "parse_syslog",
        "gold_flows",
    ],
)
def test_decoding_and_mapping_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python", plan(name) + plan(name, "sf0.1"))


@pytest.mark.parametrize(
    "name",
    ["normalize_netflow", "route_metrics", "metric_schema_drift", "link_outages"],
)
def test_json_is_parsed_once(plan, name):
    assert plan(name).count("parseJson(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "protocol_distribution",
        "hourly_anomalies",
        "anomaly_drilldown",
        "security_posture",
        "trap_log_correlation",
        "scanner_log_mentions",
        "forecast_by_protocol",
        "ingest_stats",
    ],
)
def test_totals_and_range_joins_avoid_cross_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoop|Python", plan(name))


def test_event_report_prunes_unused_flow_columns(plan):
    plan_text = plan("direction_breakdown")
    assert parse_scanned_columns(plan_text) == {
        "src_ip",
        "dst_ip",
        "in_bytes",
        "in_packets",
    }
    assert "json" not in plan_text.lower()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("recent_top_talkers", "GreaterThan(ingestion_time"),
        ("latest_flows", "GreaterThanOrEqual(ingestion_time"),
        ("largest_ocsf_events", "GreaterThanOrEqual(in_bytes"),
        ("dns_anomalies", "In(dst_port"),
        ("exfiltration_candidates", "StringStartsWith(src_ip"),
        ("link_outages", "In(trap_oid"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert any(
        pushed in line for line in plan(name).splitlines() if "PushedFilters" in line
    )


@pytest.mark.parametrize(
    "name", ["latest_flows", "top_sources", "port_scans", "preset_preview"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_log_tokens_are_semi_joined_to_scanners_before_aggregation(plan):
    tree = plan("scanner_log_mentions").split("\n\n")[0]
    assert (
        tree.rindex("HashAggregate") < tree.index("LeftSemi") < tree.index("Generate")
    )


def test_graph_iteration_avoids_edge_shuffle_and_salts_high_degree_vertices(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "_LINKS_PER_SHARE", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = session.range(3000).selectExpr(
        "string(id DIV 2900) AS src_ip", "string(id) AS dst_ip"
    )
    hosts = session.sql("VALUES ('0', 2900), ('1', 100) AS hosts (ip, degree)")
    with graphs.laid_out(edges, hosts) as join_edges:
        plan_text = join_edges(hosts)._jdf.queryExecution().executedPlan().toString()
        bucket_sizes = [
            n
            for *_, n in join_edges(hosts).groupBy("src_ip", "share").count().collect()
        ]
    plan_above_cache, cache_scan, _ = plan_text.partition("InMemoryTableScan")
    assert cache_scan and plan_above_cache.count("Exchange") == 1
    assert sum(bucket_sizes) == 3000 and max(bucket_sizes) < 200
