from datetime import date

from pyspark.sql import functions as F

from flowsift.operators.ocsf import to_ocsf
from flowsift.plans import runbook
from flowsift.queries.catalog import all_queries, get_reference_sql
from flowsift.queries.snapshot import now, read_events, read_flows, read_raw_tables
from flowsift.thresholds import Thresholds
from tests.builders import make_flow, collect_as_map, collect_sorted_tuples
from tests.comparison import assert_matches_sql


def test_recent_report_totals_match_activity_summary(spark, odd_dir, tmp_path):
    tables = read_raw_tables(spark, odd_dir).values()
    reports = runbook.validate_ingestion(*tables, str(tmp_path), now())

    recent_counts = collect_as_map(
        reports.pop("table_activity"), "table_name", "rows_last_hour"
    )
    message_count = reports["syslog_by_severity"].agg(F.sum("event_count")).first()[0]
    trap_count = reports["traps_by_type"].agg(F.sum("trap_count")).first()[0]
    assert (message_count, trap_count) == (
        recent_counts["event_logs"],
        recent_counts["snmp_traps"],
    )
    for name, report in reports.items():
        assert_matches_sql(report, get_reference_sql(all_queries()[name]), odd_dir)


def test_rerun_overwrites_only_its_run_date_partition(spark, make, odd_dir, tmp_path):
    def read_partition(report, day):
        return spark.read.parquet(f"{tmp_path}/{report}/run_date={day}")

    yesterday = date(2024, 1, 30)
    today = date(2024, 1, 31)
    spark.range(3).write.parquet(f"{tmp_path}/port_scans/run_date={yesterday}")
    initial_flows = make.flows([make_flow()])
    summary = runbook.daily_runbook(
        initial_flows,
        to_ocsf(initial_flows),
        str(tmp_path),
        today,
        Thresholds(scan_ports=0),
    )
    counts = collect_as_map(summary, "report", "row_count")
    assert (len(counts), counts["port_scans"], counts["dns_anomalies"]) == (20, 1, 0)

    flows = read_flows(spark, odd_dir)
    events = read_events(spark, odd_dir, "stream")
    runbook.daily_runbook(flows, events, str(tmp_path), today)

    assert read_partition("port_scans", yesterday).count() == 3
    for report in counts:
        if reference_sql := get_reference_sql(all_queries()[report]):
            assert_matches_sql(read_partition(report, today), reference_sql, odd_dir)


def test_daily_reports_reuse_scans_and_log_model_calls(spark, make, tmp_path):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    def stub_model(prompts, labels=None, **settings):
        return [labels[-1] if labels else repr(settings) for _ in prompts]

    source_df = make.flows(
        [make_flow(in_bytes=2**23), make_flow(in_bytes=2**30, dst_port=None)]
    ).coalesce(1)
    flows = source_df.mapInArrow(count_scan, source_df.schema)
    today = date(2024, 1, 31)
    runbook.daily_runbook(flows, to_ocsf(flows), str(tmp_path), today, model=stub_model)
    assert scan_count.value <= 8

    calls = runbook.read_report(spark, str(tmp_path), "model_calls", today)
    assert collect_sorted_tuples(calls, "task", "item", "temperature", "answer") == [
        ("classification", 1, None, None),
        ("classification", 2, None, "DNS Anomaly"),
        ("posture_narrative", 1, 0.2, "{'max_tokens': 1024, 'temperature': 0.2}"),
        ("threat_narrative", 1, 0.3, "{'max_tokens': 1024, 'temperature': 0.3}"),
    ]
