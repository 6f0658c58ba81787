"""Queries for network operations: trends, top-N rankings, capacity and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import forecast, traffic
from flowsift.plans import studies
from flowsift.queries import sql
from flowsift.queries.snapshot import output_warehouse, read_flows


def enrich_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flow with its direction, internal/external endpoint types and service name."""
    return traffic.enrich_flows(read_flows(spark, data_dir))


ENRICH_FLOWS_SQL = f"""
    WITH known (dst_port, label) AS (
        VALUES (0, 'ICMP/Other'), (22, 'SSH'), (53, 'DNS'), (80, 'HTTP'), (123, 'NTP'),
            (137, 'NetBIOS'), (138, 'NetBIOS'), (443, 'HTTPS'), (853, 'DNS-over-TLS'),
            (5353, 'mDNS')
    )
    SELECT netflow_v9.*, {sql.direction_id("rfc1918")} AS direction_id,
        {sql.direction("rfc1918")} AS direction,
        {sql.ip_type("src_ip", "rfc1918")} AS src_type,
        {sql.ip_type("dst_ip", "rfc1918")} AS dst_type,
        coalesce(label, 'Port ' || dst_port) AS service_name
    FROM netflow_v9 LEFT JOIN known USING (dst_port)
"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flow count, traffic volume and distinct addresses by hour."""
    return traffic.hourly_traffic(read_flows(spark, data_dir))


HOURLY_TRAFFIC_SQL = f"""
    SELECT strftime(ingestion_time, '%Y-%m-%d %H:00') AS hour, count(*) AS flow_count,
        {sql.TOTAL_GB}, {sql.TOTAL_PACKETS},
        count(DISTINCT src_ip) AS unique_src_ips, count(DISTINCT dst_ip) AS unique_dst_ips
    FROM netflow_v9 GROUP BY ALL
"""


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by protocol, including each protocol's percentage of all flows."""
    return traffic.protocol_distribution(read_flows(spark, data_dir))


PROTOCOL_DISTRIBUTION_SQL = f"""
    SELECT protocol_name, count(*) AS flow_count, {sql.TOTAL_GB}, {sql.TOTAL_PACKETS},
        {sql.round_quotient("100 * count(*)", "(SELECT count(*) FROM netflow_v9)", 1)} AS pct_of_flows
    FROM netflow_v9 GROUP BY protocol_name
"""


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 source addresses by traffic volume."""
    return traffic.top_sources(read_flows(spark, data_dir))


TOP_SOURCES_SQL = f"""
    SELECT src_ip, {sql.ip_type("src_ip")} AS ip_type, count(*) AS flow_count, {sql.TOTAL_MB},
        count(DISTINCT dst_ip) AS unique_destinations, count(DISTINCT dst_port) AS unique_dst_ports
    FROM netflow_v9 GROUP BY ALL ORDER BY total_mb DESC, src_ip LIMIT 20
"""


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 destination addresses by traffic volume."""
    return traffic.top_destinations(read_flows(spark, data_dir))


TOP_DESTINATIONS_SQL = f"""
    SELECT dst_ip, {sql.ip_type("dst_ip")} AS ip_type, count(*) AS flow_count, {sql.TOTAL_MB},
        count(DISTINCT src_ip) AS unique_sources
    FROM netflow_v9 GROUP BY ALL ORDER BY total_mb DESC, dst_ip LIMIT 20
"""


def top_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 services by flow count."""
    return traffic.top_services(read_flows(spark, data_dir))


TOP_SERVICES_SQL = f"""
    SELECT dst_port, service_name, protocol_name, count(*) AS flow_count,
        {sql.TOTAL_MB}, {sql.TOTAL_PACKETS}
    FROM ({ENRICH_FLOWS_SQL})
    GROUP BY ALL ORDER BY flow_count DESC, dst_port, protocol_name LIMIT 25
"""


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 conversations by total bytes."""
    return traffic.top_talkers(read_flows(spark, data_dir))


TOP_TALKERS_SQL = f"""
    SELECT src_ip, dst_ip, dst_port, protocol_name, {sql.TOTAL_BYTES}
    FROM netflow_v9 GROUP BY ALL ORDER BY total_bytes DESC, 1, 2, 3, 4 LIMIT 10
"""


def service_reply_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of connections that received a reply, per internal service."""
    return traffic.service_reply_rates(read_flows(spark, data_dir))


SERVICE_REPLY_RATES_SQL = f"""
    WITH seen AS (SELECT DISTINCT src_ip, src_port, dst_ip, dst_port, protocol FROM netflow_v9)
    SELECT ask.dst_ip AS server_ip, ask.dst_port AS server_port, ask.protocol,
        count(*) AS connections, count(reply.src_ip) AS answered,
        answered / connections AS reply_rate
    FROM seen ask
    LEFT JOIN seen reply ON reply.src_ip = ask.dst_ip AND reply.src_port = ask.dst_port
        AND reply.dst_ip = ask.src_ip AND reply.dst_port = ask.src_port
        AND reply.protocol IS NOT DISTINCT FROM ask.protocol
    WHERE {sql.is_private("ask.dst_ip")} AND ask.dst_port BETWEEN 1 AND 32767
        AND ask.src_ip <> '' AND ask.src_port > 32767
    GROUP BY 1, 2, 3
"""


def interface_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak and 95th-percentile egress bit rate for each router interface."""
    return traffic.interface_capacity(read_flows(spark, data_dir))


INTERFACE_CAPACITY_SQL = f"""
    WITH usable AS (
        SELECT agent_host, output_snmp, in_bytes, flow_start_ms AS began, flow_end_ms AS ended
        FROM netflow_v9
        WHERE agent_host <> '' AND output_snmp IS NOT NULL AND in_bytes >= 0
            AND flow_end_ms::HUGEINT - flow_start_ms BETWEEN 0 AND 3600000
    ), shares AS (
        SELECT *, began - (began % 300000 + 300000) % 300000 + step * 300000 AS opens,
            if(began = ended, (step = 0)::INT,
                (least(ended, opens + 300000) - greatest(began, opens)) / (ended - began)) AS share
        FROM (SELECT *, unnest(range(13)) AS step FROM usable)
    ), rates AS (
        SELECT agent_host, output_snmp, list(rate ORDER BY rate) AS rates
        FROM (
            SELECT agent_host, output_snmp, opens, sum(in_bytes * share) * 8 / 300 AS rate
            FROM shares WHERE share > 0 GROUP BY ALL
        )
        GROUP BY ALL
    )
    SELECT agent_host, output_snmp, len(rates) AS busy_intervals, total_bytes,
        rates[-1] AS peak_bps, rates[(95 * len(rates) + 99) // 100] AS p95_bps
    FROM rates
    JOIN (SELECT agent_host, output_snmp, {sql.TOTAL_BYTES} FROM usable GROUP BY ALL)
        USING (agent_host, output_snmp)
"""


def subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by source IPv4 subnet at the /24, /16, /8 and /0 levels."""
    return traffic.subnet_rollup(read_flows(spark, data_dir))


SUBNET_ROLLUP_SQL = f"""
    WITH split AS (
        SELECT *, string_split(src_ip, '.') AS octets,
            [o FOR o IN octets IF try_cast(o AS UTINYINT)::VARCHAR = o] AS sound
        FROM netflow_v9
    ), levels AS (
        SELECT *, unnest(if(len(octets) = 4 AND len(sound) = 4, [0, 1, 2, 3], [NULL])) AS kept
        FROM split
    )
    SELECT coalesce(array_to_string(list_resize(octets[:kept], 4, '0'), '.') || '/' || 8 * kept,
            'other') AS subnet,
        8 * kept AS prefix_length, count(*) AS flow_count, {sql.TOTAL_BYTES},
        count(DISTINCT src_ip) AS unique_sources, count(DISTINCT dst_ip) AS unique_destinations
    FROM levels GROUP BY ALL
"""


def address_profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each address under every private-address profile and flag mismatches."""
    return traffic.audit_address_profiles(read_flows(spark, data_dir))


ADDRESS_PROFILE_AUDIT_SQL = f"""
    SELECT ip, {sql.is_private("ip", "runbook")} AS private_runbook,
        {sql.is_private("ip", "batch")} AS private_batch,
        {sql.is_private("ip", "stream")} AS private_stream,
        {sql.is_private("ip")} AS private_rfc1918, {sql.ip_type("ip")} AS ip_type,
        list_unique([private_runbook, private_batch, private_stream, private_rfc1918]) > 1
            AS disputed,
        coalesce(sent, 0) AS flows_from, coalesce(received, 0) AS flows_to
    FROM (SELECT src_ip AS ip, count(*) AS sent FROM netflow_v9 GROUP BY ALL)
    FULL JOIN (SELECT dst_ip AS ip, count(*) AS received FROM netflow_v9 GROUP BY ALL) USING (ip)
    WHERE ip IS NOT NULL
"""


def forecast_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast flow count and volume for the next 12 hours, with 95% prediction intervals."""
    return forecast.forecast_traffic(read_flows(spark, data_dir))


def forecast_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast flow count per protocol for the next 12 hours, with 90% prediction intervals."""
    return forecast.forecast_by_protocol(read_flows(spark, data_dir))


def forecast_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each router's forecast with its held-out last 12 hours and save the errors."""
    warehouse = output_warehouse(spark, output_dir)
    return studies.backtest_forecasts(warehouse, read_flows(spark, data_dir))["hours"]
