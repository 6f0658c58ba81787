"""Queries for security operations: detections, threat hunting and blast radius analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import anomalies, detections, graphs, hunting, tuning
from flowsift.plans import exports
from flowsift.queries import sql
from flowsift.queries.snapshot import (
    output_warehouse,
    read_events,
    read_flows,
    read_logs,
)
from flowsift.sources.tables import read_table
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds


def port_scans(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top 30 suspected scanners by distinct destination ports, with risk levels."""
    return detections.port_scans(read_flows(spark, data_dir), thresholds)


PORT_SCANS_SQL = f"""
    SELECT src_ip, {sql.ip_type("src_ip")} AS ip_type, ports AS unique_dst_ports,
        targets AS unique_dst_ips, flows AS flow_count, {sql.round_quotient("sent", 2**20, 2)} AS total_mb,
        {sql.scan_risk("ports")} AS scan_risk
    FROM ({sql.SOURCE_STATS}) WHERE ports > 20 ORDER BY ports DESC, src_ip LIMIT 30
"""


def exfiltration_candidates(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the 30 highest-volume outbound conversations above the exfiltration threshold."""
    return detections.exfiltration_candidates(read_flows(spark, data_dir), thresholds)


EXFILTRATION_CANDIDATES_SQL = f"""
    SELECT src_ip, dst_ip, dst_port, protocol_name, count(*) AS flow_count, {sql.TOTAL_MB},
        {sql.TOTAL_PACKETS},
        {sql.round_quotient("sum(in_bytes)", "1024 * count(in_bytes)", 1)} AS avg_kb_per_flow
    FROM netflow_v9 WHERE {sql.IS_OUTBOUND}
    GROUP BY ALL HAVING sum(in_bytes) > 10_000_000 ORDER BY total_mb DESC, 1, 2, 3, 4 LIMIT 30
"""


def dns_anomalies(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign each DNS client risk levels for query volume and tunneling."""
    return detections.dns_anomalies(read_flows(spark, data_dir), thresholds)


DNS_ANOMALIES_SQL = f"""
    SELECT src_ip, count(*) AS dns_queries, {sql.round_quotient("sum(in_bytes)", 1024, 1)} AS total_kb,
        {sql.round_quotient("sum(in_bytes)", "count(in_bytes)", 0)} AS avg_bytes_per_query,
        count(DISTINCT dst_ip) AS unique_dns_servers, {sql.DNS_RISKS}
    FROM netflow_v9 WHERE {sql.IS_DNS} GROUP BY ALL
"""


def suspicious_inbound(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top 20 suspicious external sources by inbound flow count."""
    return detections.suspicious_inbound(
        read_events(spark, data_dir, "stream"), thresholds
    )


SUSPICIOUS_INBOUND_SQL = f"""
    SELECT src_ip AS external_ip, count(DISTINCT dst_ip) AS internal_targets,
        count(DISTINCT dst_port) AS unique_ports_hit, count(*) AS flow_count,
        {sql.TOTAL_MB}, {sql.TOTAL_PACKETS}
    FROM netflow_v9 WHERE {sql.direction("stream")} = 'Inbound'
    GROUP BY ALL HAVING flow_count > 50 ORDER BY flow_count DESC, external_ip LIMIT 20
"""


def flagged_ip_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Export every flagged address with its reasons, and return the exported feed."""
    feeds_dir = output_warehouse(spark, output_dir).folder("feeds")
    return exports.export_flagged_addresses(
        read_flows(spark, data_dir), feeds_dir, thresholds
    )


FLAGGED_IP_FEED_SQL = f"""
    WITH flagged AS (
        SELECT src_ip, 'dns_tunneling' AS reason FROM netflow_v9 WHERE {sql.IS_DNS}
        GROUP BY src_ip HAVING avg(in_bytes) > 200
        UNION SELECT src_ip, 'dns_volume' FROM netflow_v9 WHERE {sql.IS_DNS}
        GROUP BY src_ip HAVING count(*) > 2000
        UNION SELECT src_ip, 'exfiltration' FROM netflow_v9 WHERE {sql.IS_OUTBOUND}
        GROUP BY src_ip, dst_ip, dst_port, protocol_name HAVING sum(in_bytes) > 10_000_000
        UNION SELECT src_ip, 'inbound' FROM netflow_v9 WHERE {sql.direction("stream")} = 'Inbound'
        GROUP BY src_ip HAVING count(*) > 50
        UNION SELECT src_ip, 'port_scan' FROM ({sql.SOURCE_STATS}) WHERE ports > 20
    )
    SELECT src_ip, reasons, count(*) AS flow_count, min(ingestion_time) AS first_seen,
        max(ingestion_time) AS last_seen
    FROM netflow_v9
    JOIN (SELECT src_ip, string_agg(reason ORDER BY reason) AS reasons FROM flagged GROUP BY ALL)
        USING (src_ip)
    WHERE src_ip <> '' GROUP BY ALL
"""


def hourly_anomalies(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each hour by how far its flow count and traffic volume exceed the mean."""
    return anomalies.hourly_anomalies(read_flows(spark, data_dir), thresholds)


HOURLY_ANOMALIES_SQL = f"""
    WITH hours AS (
        SELECT strftime(ingestion_time, '%Y-%m-%d %H:00') AS hour, count(*) AS flow_count,
            {sql.TOTAL_GB}, count(DISTINCT src_ip) AS unique_src_ips,
            count(DISTINCT dst_port) AS unique_dst_ports
        FROM netflow_v9 GROUP BY ALL
    )
    SELECT *, round(avg(flow_count) OVER ()) AS mean_flows,
        round(avg(flow_count) OVER () + 2 * stddev_samp(flow_count) OVER ()) AS upper_threshold,
        {sql.hour_status("flow_count")} AS flow_status,
        {sql.hour_status("round(100 * total_gb)")} AS bytes_status
    FROM hours
"""


def anomaly_drilldown(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top 5 services in each anomalous hour by flow count increase over baseline."""
    return anomalies.anomaly_drilldown(read_flows(spark, data_dir), thresholds)


ANOMALY_DRILLDOWN_SQL = """
    WITH cells AS (
        SELECT time_bucket(INTERVAL 1 HOUR, ingestion_time) AS hour, dst_ip, dst_port,
            count(*) AS flow_count
        FROM netflow_v9 WHERE ingestion_time IS NOT NULL GROUP BY ALL
    ), peaks AS (
        SELECT hour, sum(flow_count)::BIGINT AS hour_flows, count(*) OVER () AS hours
        FROM cells GROUP BY hour
        QUALIFY hour_flows > avg(hour_flows) OVER () + 2 * stddev_samp(hour_flows) OVER ()
    )
    SELECT hour, row_number() OVER (
            PARTITION BY hour ORDER BY flow_count * hours - overall DESC, dst_ip, dst_port
        )::INT AS place,
        dst_ip, dst_port, flow_count, overall / hours AS usual_flows, hour_flows
    FROM (SELECT *, sum(flow_count) OVER (PARTITION BY dst_ip, dst_port) AS overall FROM cells)
    JOIN peaks USING (hour)
    QUALIFY place <= 5
"""


def lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a host made remote admin connections to more than 5 new targets."""
    return hunting.lateral_movement(read_flows(spark, data_dir))


LATERAL_MOVEMENT_SQL = f"""
    SELECT src_ip, day, count(DISTINCT dst_ip) FILTER (day = first_day) AS new_targets,
        count(DISTINCT dst_ip) AS targets, count(*) AS flow_count,
        min(ingestion_time) AS first_seen, max(ingestion_time) AS last_seen
    FROM (
        SELECT *, ingestion_time::DATE AS day,
            min(day) OVER (PARTITION BY src_ip, dst_ip) AS first_day
        FROM netflow_v9 WHERE {sql.IS_ADMIN} AND ingestion_time IS NOT NULL
    )
    GROUP BY ALL HAVING new_targets > 5
"""


def beaconing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal hosts that connect to the same external service at regular intervals."""
    return hunting.beaconing(read_flows(spark, data_dir))


BEACONING_SQL = f"""
    WITH connections AS (
        SELECT src_ip, dst_ip, dst_port, min(flow_start_ms) AS began, began::HUGEINT - lag(began)
            OVER (PARTITION BY src_ip, dst_ip, dst_port ORDER BY began) AS gap
        FROM netflow_v9
        WHERE {sql.is_private("src_ip")} AND NOT {sql.is_private("dst_ip")} AND dst_ip <> ''
            AND src_port IS NOT NULL AND dst_port IS NOT NULL AND flow_start_ms IS NOT NULL
        GROUP BY src_ip, dst_ip, dst_port, src_port
    )
    SELECT src_ip, dst_ip, dst_port, count(*) AS connections, avg(gap) AS mean_gap_ms,
        stddev_pop(gap) / avg(gap) AS gap_variation, min(began) AS first_start_ms,
        max(began) AS last_start_ms
    FROM connections GROUP BY ALL HAVING count(*) >= 10 AND mean_gap_ms > 0 AND gap_variation < 0.1
"""


def host_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a source probed the same port on more than 20 internal hosts."""
    return hunting.host_sweeps(read_flows(spark, data_dir))


HOST_SWEEPS_SQL = f"""
    SELECT src_ip, dst_port, time_bucket(INTERVAL 1 HOUR, ingestion_time) AS hour,
        count(DISTINCT dst_ip) AS targets, count(*) AS flow_count,
        count(*) FILTER (tcp_flags & 2 <> 0 AND tcp_flags & 16 = 0) AS syn_only_flows
    FROM netflow_v9
    WHERE {sql.is_private("dst_ip")} AND src_ip <> '' AND dst_port IS NOT NULL
        AND ingestion_time IS NOT NULL
    GROUP BY ALL HAVING targets > 20
"""


def scanner_log_mentions(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize the device log messages that mention each port scanner's IP address."""
    flows = read_flows(spark, data_dir)
    logs = read_logs(spark, data_dir)
    return hunting.scanner_log_mentions(flows, logs, thresholds)


SCANNER_LOG_MENTIONS_SQL = f"""
    WITH mentions AS (
        SELECT *, unnest(list_distinct(
            [rtrim(run, '.') FOR run IN regexp_extract_all(message, '[0-9.]+')])) AS named
        FROM event_logs
    )
    SELECT src_ip, ports AS unique_dst_ports, count(named) AS log_count,
        count(DISTINCT nullif(source, '')) AS device_count, min(severity) AS worst_severity,
        min(ingestion_time) AS first_logged, max(ingestion_time) AS last_logged
    FROM ({sql.SOURCE_STATS}) LEFT JOIN mentions ON named = src_ip
    WHERE ports > 20 AND src_ip <> '' GROUP BY ALL
"""


def admin_access_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of internal hosts linked by remote admin traffic."""
    return graphs.admin_access_groups(read_flows(spark, data_dir))


ADMIN_ACCESS_GROUPS_SQL = f"""
    WITH RECURSIVE arcs AS (
        SELECT DISTINCT unnest([src_ip, dst_ip]) AS ip, unnest([dst_ip, src_ip]) AS peer
        FROM netflow_v9 WHERE {sql.IS_ADMIN}
    ), linked AS (
        SELECT ip, ip AS member FROM arcs
        UNION
        SELECT linked.ip, peer FROM linked JOIN arcs ON arcs.ip = member
    )
    SELECT ip, min(member) AS group_id, count(*) AS group_size, neighbours
    FROM linked JOIN (SELECT ip, count(*) AS neighbours FROM arcs GROUP BY ip) USING (ip)
    GROUP BY ALL
"""


def compromise_reach(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the hosts reachable from exfiltration suspects, with their earliest arrival times."""
    return graphs.compromise_reach(read_flows(spark, data_dir), thresholds)


COMPROMISE_REACH_SQL = f"""
    WITH RECURSIVE paths AS (
        SELECT src_ip AS ip, '-infinity'::TIMESTAMPTZ AS arrived
        FROM netflow_v9
        WHERE {sql.is_private("src_ip")} AND NOT {sql.is_private("dst_ip")} AND dst_ip <> ''
        GROUP BY src_ip, dst_ip HAVING sum(in_bytes) > 10_000_000
        UNION
        SELECT dst_ip, ingestion_time
        FROM paths JOIN netflow_v9 ON src_ip = ip AND ingestion_time > arrived
        WHERE {sql.IS_ADMIN}
    )
    SELECT ip, isinf(min(arrived)) AS is_suspect, if(is_suspect, NULL, min(arrived)) AS reached_at
    FROM paths GROUP BY ip
"""


def host_dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score internal hosts by how much the rest of the network depends on them."""
    return graphs.host_dependency_rank(read_flows(spark, data_dir))


def threshold_tuning(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the alerts for each candidate threshold and evaluate them against analyst labels."""
    labels = read_table(spark, data_dir, "conversation_labels")
    return tuning.evaluate_thresholds(read_flows(spark, data_dir), labels, thresholds)


THRESHOLD_TUNING_SQL = f"""
    WITH judged AS (
        FROM netflow_v9 LEFT JOIN (
            SELECT DISTINCT ON (src_ip, dst_ip, dst_port, protocol_name) * FROM conversation_labels
            WHERE risk_label IS NOT NULL ORDER BY labeled_at DESC, label_id DESC
        ) USING (src_ip, dst_ip, dst_port, protocol_name)
    ), subjects AS (
        SELECT 'port_scan' AS detection, count(DISTINCT dst_port) AS score, NULL::BOOLEAN AS bad
        FROM judged GROUP BY src_ip
        UNION ALL SELECT 'dns_volume', count(*), bool_or(risk_label = 'DNS Anomaly')
        FROM judged WHERE {sql.IS_DNS} GROUP BY src_ip
        UNION ALL SELECT 'dns_tunneling', avg(in_bytes), bool_or(risk_label = 'DNS Anomaly')
        FROM judged WHERE {sql.IS_DNS} GROUP BY src_ip
        UNION ALL SELECT 'exfiltration', sum(in_bytes), bool_or(risk_label LIKE '%Exfiltration')
        FROM judged WHERE {sql.IS_OUTBOUND} GROUP BY src_ip, dst_ip, dst_port, protocol_name
    ), settings AS (
        SELECT detection, usual, unnest(range(-6, 7))::INT AS step,
            if(detection = 'port_scan', NULL, 1) AS has_verdicts
        FROM (VALUES ('port_scan', 20), ('dns_volume', 2000), ('dns_tunneling', 200),
            ('exfiltration', 10_000_000)) AS defaults (detection, usual)
    )
    SELECT detection, step, threshold, count(*) FILTER (score > threshold) AS alerts,
        has_verdicts * count(*) FILTER (score > threshold AND bad) AS true_alerts,
        has_verdicts * count(*) FILTER (score > threshold AND NOT bad) AS false_alerts,
        count(*) FILTER (bad) - true_alerts AS missed
    FROM (SELECT *, usual * pow(2, step) AS threshold FROM settings)
    LEFT JOIN subjects USING (detection) GROUP BY detection, step, threshold, has_verdicts
"""
