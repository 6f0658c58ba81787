"""Ingestion queries for table setup, collector payloads, datagrams and syslog frames."""

from __future__ import annotations

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.operators import metrics, routing
from flowsift.plans import exports, ingest
from flowsift.queries import sql
from flowsift.queries.snapshot import (
    output_warehouse,
    read_flows,
    read_posts,
    read_raw_tables,
)
from flowsift.schemas import FLOWS
from flowsift.sources import netflow_v5
from flowsift.sources.tables import read_table


def setup_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    storage_format: str = "parquet",
) -> DataFrame:
    """Create the tables in a catalog schema, load the snapshot, and describe their columns."""
    warehouse = replace(
        output_warehouse(spark, output_dir),
        schema=schema or f"telemetry_{uuid4().hex[:12]}",
        format=storage_format,
    )
    ingest.create_tables(warehouse)
    ingest.append_tables(warehouse, read_raw_tables(spark, data_dir))
    # create_tables is idempotent: a second call returns the existing tables unchanged.
    return ingest.describe_tables(ingest.create_tables(warehouse))


def unwrap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the metrics from all valid payloads and return them as JSON."""
    metrics_df = metrics.extract_metrics(read_posts(spark, data_dir))
    return metrics_df.withColumn("metric", F.to_json("metric"))


def stamp_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each metric with static tags and its ingestion time, and return it as JSON."""
    enriched_df = metrics.enrich_metrics(
        metrics.extract_metrics(read_posts(spark, data_dir))
    )
    return enriched_df.withColumn("metric", F.to_json("metric"))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that are not valid JSON, including their full bodies."""
    return metrics.rejected_payloads(read_posts(spark, data_dir))


REJECTED_PAYLOADS_SQL = """
    SELECT payload_id, received_at, content_encoding, body
    FROM collector_payloads WHERE NOT json_valid(body)
"""


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing destination for each metric and each malformed payload."""
    routed_df = routing.route_metrics(read_posts(spark, data_dir), tables=())
    return routed_df.select("payload_id", "metric_no", "received_at", "destination")


ROUTE_METRICS_SQL = f"""
    SELECT payload_id, metric_no, received_at, CASE
        WHEN bad_field IS NOT NULL THEN 'bad_value'
        WHEN kind = 'netflow' THEN 'netflow_v9'
        WHEN kind = 'syslog' THEN 'event_logs'
        WHEN kind = 'snmp_trap' THEN 'snmp_traps'
        ELSE 'unrouted' END AS destination
    FROM ({sql.METRICS})
    UNION ALL
    SELECT payload_id, NULL, received_at, 'invalid_json' FROM ({REJECTED_PAYLOADS_SQL})
"""


def normalize_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize NetFlow metrics from collector payloads into typed rows."""
    return routing.normalize_netflow(read_posts(spark, data_dir))


NORMALIZE_NETFLOW_SQL = f"""
    SELECT payload_id, metric_no,
        {sql.metric_text("fields.src")} AS src_ip,
        {sql.metric_text("fields.dst")} AS dst_ip,
        {sql.metric_integer("src_port", "INT")} AS src_port,
        {sql.metric_integer("dst_port", "INT")} AS dst_port,
        CASE lower(metric ->> '$.fields.protocol')
            WHEN 'icmp' THEN 1 WHEN 'igmp' THEN 2 WHEN 'tcp' THEN 6
            WHEN 'udp' THEN 17 WHEN 'gre' THEN 47 WHEN 'esp' THEN 50
            ELSE CASE WHEN json_type(metric, '$.fields.protocol_number') LIKE '%BIGINT'
                THEN try_cast(metric ->> '$.fields.protocol_number' AS INT) END
        END AS protocol,
        {sql.metric_text("fields.protocol")} AS protocol_name,
        {sql.metric_integer("in_bytes", "BIGINT")} AS in_bytes,
        {sql.metric_integer("in_packets", "BIGINT")} AS in_packets,
        {sql.metric_text("tags.source")} AS agent_host,
        received_at AS ingestion_time,
        {sql.metric_text("tags.host")} AS host
    FROM ({sql.METRICS}) WHERE kind = 'netflow' AND bad_field IS NULL
"""


def normalize_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize syslog metrics from collector payloads into typed rows."""
    return routing.normalize_syslog(read_posts(spark, data_dir))


NORMALIZE_SYSLOG_SQL = f"""
    SELECT payload_id, metric_no,
        {sql.metric_integer("severity_code", "INT")} AS severity,
        {sql.metric_text("fields.severity")} AS severity_name,
        {sql.metric_integer("facility_code", "INT")} AS facility,
        {sql.metric_text("fields.facility")} AS facility_name,
        {sql.metric_text("tags.hostname", "fields.hostname")} AS hostname,
        {sql.metric_text("fields.appname")} AS app_name,
        {sql.metric_text("fields.procid")} AS proc_id,
        {sql.metric_text("fields.msgid")} AS msg_id,
        {sql.metric_text("fields.message")} AS message,
        received_at AS ingestion_time,
        {sql.metric_text("tags.host")} AS host,
        {sql.metric_text("tags.source")} AS source
    FROM ({sql.METRICS}) WHERE kind = 'syslog' AND bad_field IS NULL
"""


def normalize_snmp_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize SNMP trap metrics from collector payloads into rows, preserving all varbinds."""
    return routing.normalize_snmp_traps(read_posts(spark, data_dir))


def ingest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected records and return them with their rejection reasons."""
    warehouse = output_warehouse(spark, output_dir)
    return ingest.quarantine_rejects(warehouse, read_posts(spark, data_dir)).drop(
        "original_text"
    )


INGEST_REJECTS_SQL = f"""
    SELECT payload_id, metric_no, received_at, 'bad_value' AS reason, kind AS telemetry_type,
        bad_field
    FROM ({sql.METRICS}) WHERE bad_field IS NOT NULL
    UNION ALL
    SELECT payload_id, NULL, received_at, 'invalid_json', NULL, NULL FROM ({REJECTED_PAYLOADS_SQL})
"""


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative received, sent and error counts at 30-second intervals."""
    return routing.ingest_stats(
        routing.route_metrics(read_posts(spark, data_dir), tables=())
    )


INGEST_STATS_SQL = f"""
    SELECT interval_start,
        (sum(count(*)) OVER so_far)::BIGINT AS received,
        (sum(count(*) - count(bad_field)) OVER so_far)::BIGINT AS sent,
        (sum(count(bad_field)) OVER so_far)::BIGINT AS errors
    FROM (
        SELECT time_bucket(INTERVAL 30 SECOND, received_at) AS interval_start, bad_field
        FROM ({sql.METRICS}) WHERE kind IN ('netflow', 'syslog', 'snmp_trap')
    )
    GROUP BY interval_start
    WINDOW so_far AS (ORDER BY interval_start)
"""


def metric_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed tags and fields with their types and first and last seen times."""
    return metrics.metric_schema_drift(
        metrics.extract_metrics(read_posts(spark, data_dir))
    )


METRIC_SCHEMA_DRIFT_SQL = f"""
    WITH sections AS (
        SELECT kind, received_at, unnest(['tags', 'fields']) AS section,
            unnest([metric -> '$.tags', metric -> '$.fields']) AS content
        FROM ({sql.METRICS})
    ), entries AS (
        SELECT kind, received_at, section, unnest(json_keys(content)) AS key_name,
            unnest(json_type(content, '$.*')) AS found
        FROM sections WHERE json_type(content) = 'OBJECT'
    ), seen AS (
        SELECT kind AS telemetry_type, section, key_name,
            CASE WHEN found = 'VARCHAR' THEN 'string'
                WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(found) END AS json_type,
            count(*) AS metric_count, min(received_at) AS first_seen, max(received_at) AS last_seen
        FROM entries GROUP BY ALL
    )
    SELECT *, count(nullif(json_type, 'null'))
        OVER (PARTITION BY telemetry_type, section, key_name) > 1 AS mixed
    FROM seen
"""


def archive_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich and archive all metrics, then read the archive back and summarize each metric."""
    archive_dir = output_warehouse(spark, output_dir).folder("metric_archive")
    exports.archive_metrics(read_posts(spark, data_dir), archive_dir)
    return metrics.describe_metrics(exports.read_archive(spark, archive_dir))


ARCHIVE_METRICS_SQL = f"""
    SELECT payload_id, metric_no, kind AS telemetry_type,
        CASE coalesce(json_type(metric, '$.tags.collector'), 'NULL') WHEN 'NULL' THEN 'agent'
            WHEN 'VARCHAR' THEN metric ->> '$.tags.collector' END AS collector,
        CASE coalesce(json_type(metric, '$.tags.environment'), 'NULL') WHEN 'NULL' THEN 'demo'
            WHEN 'VARCHAR' THEN metric ->> '$.tags.environment' END AS environment,
        strftime(received_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS ingestion_time,
        list_unique(list_concat(json_keys(metric, '$.tags'), ['collector', 'environment']))::INT
            AS tag_count,
        list_unique(list_concat(json_keys(metric, '$.fields'), ['ingestion_time']))::INT
            AS field_count
    FROM ({sql.METRICS}) WHERE json_type(metric) = 'OBJECT'
"""


def flow_json_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each flow as one JSON record for forwarding, and return the written records."""
    export_dir = output_warehouse(spark, output_dir).folder("flow_records")
    return exports.export_records(read_flows(spark, data_dir), export_dir)


FLOW_JSON_RECORDS_SQL = f"""
    SELECT {sql.compact_json(*FLOWS.names)} AS record
    FROM (SELECT * REPLACE (epoch_us(ingestion_time) AS ingestion_time) FROM netflow_v9)
"""


def decode_netflow_v5(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode captured datagrams into a flow table and return the flows with their packet IDs."""
    packets = read_table(spark, data_dir, "netflow_packets")
    return ingest.load_packets(output_warehouse(spark, output_dir), packets)


DECODE_NETFLOW_V5_SQL = f"""
    WITH records AS (
        SELECT *, substr(digits, 49 + 96 * record_no, 96) AS record,
            seconds * 1000 + nanoseconds // 1000000 - 2147483648 AS origin
        FROM (SELECT *, unnest(range(record_count)) AS record_no FROM ({sql.VALID_PACKETS}))
    ), timed AS (
        SELECT *,
            origin + ({sql.decode_uint("record", 24, 4)} - uptime + 6442450944) % 4294967296
                AS flow_start_ms,
            origin + ({sql.decode_uint("record", 28, 4)} - uptime + 6442450944) % 4294967296
                AS flow_end_ms
        FROM records
    )
    SELECT packet_id, record_no::INT AS record_no,
        {sql.decode_ipv4("record", 0)} AS src_ip,
        {sql.decode_ipv4("record", 4)} AS dst_ip,
        {sql.decode_uint("record", 32, 2)}::INT AS src_port,
        {sql.decode_uint("record", 34, 2)}::INT AS dst_port,
        {sql.decode_uint("record", 38, 1)}::INT AS protocol,
        CASE protocol WHEN 1 THEN 'icmp' WHEN 2 THEN 'igmp' WHEN 6 THEN 'tcp' WHEN 17 THEN 'udp'
            WHEN 47 THEN 'gre' WHEN 50 THEN 'esp' ELSE '' END AS protocol_name,
        {sql.decode_uint("record", 20, 4)} AS in_bytes,
        {sql.decode_uint("record", 16, 4)} AS in_packets,
        flow_end_ms - flow_start_ms AS flow_duration_ms,
        {sql.decode_uint("record", 40, 2)}::INT AS src_as,
        {sql.decode_uint("record", 42, 2)}::INT AS dst_as,
        {sql.decode_uint("record", 12, 2)}::INT AS input_snmp,
        {sql.decode_uint("record", 14, 2)}::INT AS output_snmp,
        {sql.decode_ipv4("record", 8)} AS next_hop,
        {sql.decode_uint("record", 37, 1)}::INT AS tcp_flags,
        {sql.decode_uint("record", 39, 1)}::INT AS tos,
        agent_host, flow_start_ms, flow_end_ms, received_at AS ingestion_time, host
    FROM timed
"""


def rejected_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed datagrams with their sender and rejection reason."""
    rejected_df = netflow_v5.filter_rejected_packets(
        read_table(spark, data_dir, "netflow_packets")
    )
    return rejected_df.select("packet_id", "received_at", "agent_host", "reason")


REJECTED_PACKETS_SQL = f"""
    SELECT packet_id, received_at, agent_host, CASE
        WHEN octet_length(packet) < 24 THEN 'short_header'
        WHEN version <> 5 THEN 'wrong_version'
        WHEN record_count > 30 THEN 'too_many_records'
        ELSE 'truncated_records' END AS reason
    FROM ({sql.PACKET_HEADERS}) ANTI JOIN ({sql.VALID_PACKETS}) USING (packet_id)
"""


def parse_syslog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the captured syslog frames into an event log table, and return the rows."""
    frames = read_table(spark, data_dir, "syslog_frames")
    return ingest.load_syslog_frames(output_warehouse(spark, output_dir), frames)
