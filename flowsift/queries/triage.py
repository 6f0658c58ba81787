"""Queries for analyst triage and executive summaries, plus the daily reporting runbook."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import narratives, triage
from flowsift.operators.inference import TextClassifier, Model, TextGenerator
from flowsift.operators.rule_model import RuleBasedModel
from flowsift.plans import runbook
from flowsift.queries import sql
from flowsift.queries.snapshot import now, output_warehouse, read_events, read_flows
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds


def top_threats(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top 10 sources that exceed the distinct-port or traffic volume threshold."""
    return triage.top_threats(read_flows(spark, data_dir), thresholds)


TOP_THREATS_SQL = f"""
    SELECT src_ip, ports AS unique_ports, targets AS unique_targets, flows,
        {sql.round_quotient("sent", 2**20, 1)} AS total_mb, {sql.ip_type("src_ip")} AS ip_type
    FROM ({sql.SOURCE_STATS}) WHERE ports > 50 OR sent > 100_000_000
    ORDER BY ports DESC, src_ip LIMIT 10
"""


def handoff_brief(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Format the top threats as one finding per line and build the shift handoff prompt."""
    return triage.build_handoff_prompt(top_threats(spark, data_dir, thresholds))


HANDOFF_BRIEF_SQL = f"""
    SELECT coalesce(string_agg(line, chr(10) ORDER BY unique_ports DESC, src_ip), '') AS findings,
        count(line)::INT AS line_count, $${triage.HANDOFF_INSTRUCTION}$$ || findings AS prompt
    FROM (
        SELECT *, printf('IP: %s (%s) - %d unique ports, %d targets, %.1f MB transferred, %d flows',
            src_ip, ip_type, unique_ports, unique_targets, total_mb, flows) AS line
        FROM ({TOP_THREATS_SQL})
    )
"""


def threat_narrative(
    spark: SparkSession, data_dir: str, model: TextGenerator = RuleBasedModel()
) -> DataFrame:
    """Generate the shift handoff with the given language model or the rule-based default."""
    return narratives.threat_narrative(top_threats(spark, data_dir), model)


def top_conversations(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top 25 conversations by volume, with internal/external endpoint types."""
    return triage.top_conversations(read_flows(spark, data_dir), thresholds)


TOP_CONVERSATIONS_SQL = f"""
    SELECT src_ip, dst_ip, dst_port, protocol_name, count(*) AS flow_count, {sql.TOTAL_MB},
        {sql.ip_type("src_ip")} AS src_type, {sql.ip_type("dst_ip")} AS dst_type
    FROM netflow_v9
    GROUP BY ALL HAVING sum(in_bytes) > 5_000_000 ORDER BY total_mb DESC, 1, 2, 3, 4 LIMIT 25
"""


def classify_conversations(
    spark: SparkSession, data_dir: str, model: TextClassifier = RuleBasedModel()
) -> DataFrame:
    """Describe the top conversations and classify them with `model` (rule-based by default)."""
    return triage.classify_conversations(top_conversations(spark, data_dir), model)


def security_posture(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize network-wide traffic and risk indicators in a single row."""
    return triage.security_posture(read_flows(spark, data_dir), thresholds)


SECURITY_POSTURE_SQL = f"""
    SELECT count(*) AS total_flows, {sql.TOTAL_GB}, count(DISTINCT src_ip) AS unique_src_ips,
        count(DISTINCT dst_ip) AS unique_dst_ips, count(DISTINCT dst_port) AS unique_ports,
        count(*) FILTER ({sql.IS_DNS}) AS dns_flows,
        count(*) FILTER (dst_port = 443) AS https_flows,
        min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen,
        count(DISTINCT [src_ip]) FILTER (source_ports > 50) AS scan_candidates,
        count(DISTINCT [src_ip]) FILTER (source_lookups > 1000) AS dns_heavy_hitters
    FROM (
        SELECT *, count(DISTINCT dst_port) OVER same_source AS source_ports,
            count(*) FILTER ({sql.IS_DNS}) OVER same_source AS source_lookups
        FROM netflow_v9 WINDOW same_source AS (PARTITION BY src_ip)
    )
"""


def posture_brief(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Format the security posture as labeled lines and build the executive summary prompt."""
    return triage.build_posture_prompt(
        security_posture(spark, data_dir, thresholds), thresholds
    )


POSTURE_BRIEF_SQL = rf"""
    SELECT printf(
            E'TIME WINDOW: %s to %s\nTOTAL FLOWS: %d\nTOTAL BANDWIDTH: %.2f GB\n'
            || E'UNIQUE SOURCE IPs: %d\nUNIQUE DEST IPs: %d\nUNIQUE DEST PORTS: %d\n'
            || E'HTTPS FLOWS: %d (%.1f%%)\nDNS FLOWS: %d\nPORT SCAN CANDIDATES (>50 ports): %d\n'
            || 'DNS HEAVY HITTERS (>1000 queries): %d',
            first_seen::TIMESTAMP::VARCHAR, last_seen::TIMESTAMP::VARCHAR, total_flows, total_gb,
            unique_src_ips, unique_dst_ips, unique_ports, https_flows, https_pct, dns_flows,
            scan_candidates, dns_heavy_hitters
        ) AS facts,
        https_pct, $${triage.POSTURE_INSTRUCTION}$$ || facts AS prompt
    FROM (
        SELECT *, {sql.round_quotient("100 * https_flows", "total_flows", 1)} AS https_pct
        FROM ({SECURITY_POSTURE_SQL})
    )
"""


def posture_narrative(
    spark: SparkSession, data_dir: str, model: TextGenerator = RuleBasedModel()
) -> DataFrame:
    """Generate the executive summary with the given language model or the rule-based default."""
    return narratives.posture_narrative(security_posture(spark, data_dir), model)


def daily_runbook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    model: Model | None = None,
) -> DataFrame:
    """Generate and save all 20 reports and the model output; return each report's row count."""
    flows = read_flows(spark, data_dir)
    events = read_events(spark, data_dir, "stream")
    reports_dir = output_warehouse(spark, output_dir).folder("reports")
    return runbook.daily_runbook(
        flows, events, reports_dir, run_date or now().date(), thresholds, model
    )
