"""Routine reports: ingestion checks and the daily operations runbook."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.operators import (
    anomalies,
    detections,
    forecast,
    health,
    narratives,
    ocsf,
    summaries,
    traffic,
    triage,
)
from flowsift.operators.inference import Model
from flowsift.operators.rule_model import RuleBasedModel
from flowsift.plans.parallel import run_parallel
from flowsift.sources.scratch import materialize
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

ReportBuilders = Mapping[str, Callable[[], DataFrame]]


def validate_ingestion(
    flows: DataFrame,
    logs: DataFrame,
    traps: DataFrame,
    report_dir: str,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Check that all three telemetry types are arriving; write and return the five reports.

    `as_of` is resolved once, so all reports use the same reference time.
    """
    as_of = as_of or datetime.now(UTC)
    tables = {"netflow_v9": flows, "event_logs": logs, "snmp_traps": traps}
    builders = {
        "table_activity": lambda: health.table_activity(tables, as_of),
        "recent_top_talkers": lambda: health.recent_top_talkers(flows, as_of),
        "syslog_by_severity": lambda: health.syslog_by_severity(logs, as_of),
        "traps_by_type": lambda: health.traps_by_type(traps, as_of),
        "ingestion_rate": lambda: health.ingestion_rate(flows, as_of),
    }
    return _write_reports(
        flows.sparkSession, builders, report_dir, f"as_of={as_of:%Y%m%dT%H%M%S}"
    )


def daily_runbook(
    flows: DataFrame,
    events: DataFrame,
    report_dir: str,
    run_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    model: Model | None = None,
) -> DataFrame:
    """Run all twenty reports on the flows and their OCSF events; return the written row counts.

    Each report is written to `<report_dir>/<report>/run_date=<date>`, and all model prompts and
    responses are logged alongside as `model_calls`. The date labels the run and does not filter the
    input. A rerun overwrites only that date's partitions.

    Four aggregates are materialized first. All reports except the two latest-record listings read
    these instead of the large source tables.
    """
    spark = flows.sparkSession
    partition = f"run_date={run_date:%Y-%m-%d}"
    model = model or RuleBasedModel(thresholds.threat_ports)
    aggregates = {
        "conversations": summaries.aggregate_by_conversation(flows),
        "protocol_hours": summaries.aggregate_by_protocol_and_hour(flows),
        "hours": traffic.aggregate_by_hour(flows),
        "event_totals": summaries.aggregate_events_by_conversation(events),
    }
    materialized = run_parallel(
        spark, aggregates, lambda name: materialize(aggregates[name])
    )
    conversations, hourly_by_protocol, hourly_totals, event_totals = (
        materialized.values()
    )
    builders = {
        "table_health": lambda: health.table_health(conversations, event_totals),
        "latest_flows": lambda: health.latest_flows(flows),
        "latest_ocsf_events": lambda: ocsf.latest_ocsf_events(events),
        "mapping_consistency": lambda: ocsf.check_mapping_consistency(event_totals),
        "hourly_traffic": lambda: traffic.traffic_trend(hourly_totals),
        "protocol_distribution": lambda: traffic.protocol_distribution(
            hourly_by_protocol
        ),
        "top_sources": lambda: traffic.top_sources(conversations),
        "top_destinations": lambda: traffic.top_destinations(conversations),
        "top_services": lambda: traffic.top_services(conversations),
        "direction_by_protocol": lambda: ocsf.direction_by_protocol(event_totals),
        "port_scans": lambda: detections.port_scans(conversations, thresholds),
        "exfiltration_candidates": lambda: detections.exfiltration_candidates(
            conversations, thresholds
        ),
        "dns_anomalies": lambda: detections.dns_anomalies(conversations, thresholds),
        "hourly_anomalies": lambda: anomalies.classify_hourly_anomalies(
            hourly_totals, thresholds
        ),
        "suspicious_inbound": lambda: detections.suspicious_inbound(
            event_totals, thresholds
        ),
        "forecast_traffic": lambda: forecast.forecast_traffic(hourly_by_protocol),
        "forecast_by_protocol": lambda: forecast.forecast_by_protocol(
            hourly_by_protocol
        ),
        "handoff_brief": lambda: triage.build_handoff_prompt(
            triage.top_threats(conversations, thresholds)
        ),
        "classify_conversations": lambda: triage.classify_conversations(
            triage.top_conversations(conversations, thresholds), model
        ),
        "posture_brief": lambda: triage.build_posture_prompt(
            triage.security_posture(conversations, thresholds), thresholds
        ),
    }
    reports = _write_reports(spark, builders, report_dir, partition)
    model_reports = [
        reports[name]
        for name in ("handoff_brief", "posture_brief", "classify_conversations")
    ]
    _write_reports(
        spark,
        {"model_calls": lambda: narratives.model_calls(*model_reports, model)},
        report_dir,
        partition,
    )
    return health.row_counts(reports).select(
        F.lit(run_date).alias("run_date"),
        F.col("table_name").alias("report"),
        "row_count",
    )


def read_report(
    spark: SparkSession, report_dir: str, report_name: str, run_date: date
) -> DataFrame:
    """Read a report written by `daily_runbook`, with `run_date` as the first column."""
    df = spark.read.parquet(f"{report_dir}/{report_name}/run_date={run_date:%Y-%m-%d}")
    return df.select(F.lit(run_date).alias("run_date"), "*")


def _write_reports(
    spark: SparkSession, builders: ReportBuilders, report_dir: str, partition: str
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        report = builders[name]()
        path = f"{report_dir}/{name}/{partition}"
        report.write.parquet(path, mode="overwrite")
        return spark.read.schema(report.schema).parquet(path)

    return run_parallel(spark, builders, write_report)
