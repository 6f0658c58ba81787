"""Queries that map flows to OCSF, nested or through a preset, and report on the events."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import health, mapping, ocsf, presets
from flowsift.plans import ocsf as loads
from flowsift.queries import sql
from flowsift.queries.cleaning import DEDUPE_FLOWS_SQL
from flowsift.queries.snapshot import (
    now,
    output_warehouse,
    read_events,
    read_flows,
    read_logs,
)
from flowsift.sources.tables import read_table

# Field mapping from syslog messages to OCSF base events.
LOG_EVENT_FIELDS = (
    {"name": "class_uid", "literal": 0},
    {"name": "metadata__version", "literal": ocsf.OCSF_VERSION},
    {"name": "device__hostname", "from": "hostname"},
    {"name": "device__ip", "from": "source"},
    {"name": "message", "from": "message"},
    {"name": "time", "expr": "unix_millis(ingestion_time)"},
    {"name": "log_level", "expr": "lower(severity_name)"},
    {"name": "is_alert", "expr": "severity <= 3"},
)


def ocsf_batch_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all flows to the OCSF table, write the validation results, and return the table."""
    warehouse = output_warehouse(spark, output_dir)
    loads.load_ocsf_batch(warehouse, read_flows(spark, data_dir), run_time=now())
    return loads.get_or_create_event_table(warehouse).read()


OCSF_BATCH_LOAD_SQL = sql.nested_events("batch")


def reconcile_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all flows to the OCSF table and return the source and target row counts."""
    target = loads.get_or_create_event_table(output_warehouse(spark, output_dir))
    loads.write_events(read_flows(spark, data_dir), target, run_time=now())
    return health.reconcile_counts(read_flows(spark, data_dir), target.read())


RECONCILE_COUNTS_SQL = """
    SELECT unnest(['netflow_v9 (source)', 'netflow_ocsf (target)']) AS table_name,
        count(*) AS row_count
    FROM netflow_v9
"""


def direction_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow, byte and packet totals for batch events by direction."""
    return ocsf.direction_breakdown(read_events(spark, data_dir, "batch"))


DIRECTION_BREAKDOWN_SQL = f"""
    SELECT {sql.direction("batch")} AS direction, count(*) AS flow_count,
        {sql.TOTAL_BYTES}, {sql.TOTAL_PACKETS}
    FROM netflow_v9 GROUP BY ALL
"""


def direction_by_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and distinct IP counts for streaming events by direction and protocol."""
    return ocsf.direction_by_protocol(read_events(spark, data_dir, "stream"))


DIRECTION_BY_PROTOCOL_SQL = f"""
    SELECT {sql.direction("stream")} AS direction, lower(protocol_name) AS protocol,
        count(*) AS flow_count, {sql.TOTAL_GB}, {sql.TOTAL_PACKETS},
        count(DISTINCT src_ip) AS unique_src_ips, count(DISTINCT dst_ip) AS unique_dst_ips
    FROM netflow_v9 GROUP BY ALL
"""


def largest_ocsf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 batch events by bytes transferred."""
    return ocsf.largest_ocsf_events(read_events(spark, data_dir, "batch"))


LARGEST_OCSF_EVENTS_SQL = f"""
    SELECT {sql.EVENT_MILLIS} AS time, src_ip, src_port, dst_ip, dst_port,
        lower(protocol_name) AS protocol, {sql.direction("batch")} AS direction,
        in_bytes AS bytes_in, in_packets AS packets_in, 'Example' AS vendor
    FROM netflow_v9 ORDER BY bytes_in DESC, 1, 2, 3, 4, 5, 6, 7, 9 LIMIT 10
"""


def latest_ocsf_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent streaming events."""
    return ocsf.latest_ocsf_events(read_events(spark, data_dir, "stream"))


LATEST_OCSF_EVENTS_SQL = f"""
    SELECT make_timestamptz({sql.EVENT_MILLIS} * 1000) AS event_time, 'Traffic' AS activity_name,
        'Informational' AS severity, 'Success' AS status, src_ip, src_port, dst_ip, dst_port,
        lower(protocol_name) AS protocol, {sql.direction("stream")} AS direction,
        in_bytes AS bytes_in, in_packets AS packets_in, 'Example' AS vendor
    FROM netflow_v9 ORDER BY event_time DESC, 5, 6, 7, 8, 9, 10, 11, 12 LIMIT 20
"""


def mapping_consistency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the events and count the stored rows by their constant OCSF labels."""
    target = loads.get_or_create_event_table(output_warehouse(spark, output_dir))
    loads.write_events(read_flows(spark, data_dir), target, run_time=now())
    return ocsf.check_mapping_consistency(target.read())


MAPPING_CONSISTENCY_SQL = f"""
    SELECT activity_name, category_name, class_name, severity, status, count(*) AS cnt
    FROM ({OCSF_BATCH_LOAD_SQL}) GROUP BY 1, 2, 3, 4, 5
"""


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and traffic volume of flows and their streaming events."""
    return health.table_health(
        read_flows(spark, data_dir), read_events(spark, data_dir, "stream")
    )


TABLE_HEALTH_SQL = f"""
    SELECT unnest(['netflow_v9', 'netflow_ocsf_stream']) AS table_name, count(*) AS total_rows,
        unnest([min(ingestion_time), min(event_time)]) AS earliest_record,
        unnest([max(ingestion_time), max(event_time)]) AS latest_record, {sql.TOTAL_GB}
    FROM (SELECT *, make_timestamptz({sql.EVENT_MILLIS} * 1000) AS event_time FROM netflow_v9)
"""


def apply_mapping(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[mapping.Field] = LOG_EVENT_FIELDS,
) -> DataFrame:
    """Apply a declarative field mapping to the syslog table."""
    return mapping.apply_mapping(read_logs(spark, data_dir), fields)


APPLY_MAPPING_SQL = f"""
    SELECT 0 AS class_uid, '1.3.0' AS metadata__version, hostname AS device__hostname,
        source AS device__ip, message, {sql.INGESTION_MILLIS} AS time,
        lower(severity_name) AS log_level, severity <= 3 AS is_alert
    FROM event_logs
"""


def bronze_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows in the preset's bronze schema of 16 typed columns."""
    return presets.build_flow_preset().to_bronze(read_flows(spark, data_dir))


BRONZE_FLOWS_SQL = sql.bronze_rows("netflow_v9")


def silver_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows in the preset's silver schema: the bronze columns plus direction."""
    return presets.build_flow_preset().to_silver(read_flows(spark, data_dir))


SILVER_FLOWS_SQL = sql.silver_rows("netflow_v9", "stream")


def gold_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flows as flat OCSF events in the preset's gold schema."""
    return presets.build_flow_preset().stages(read_flows(spark, data_dir)).gold


GOLD_FLOWS_SQL = sql.gold_rows("netflow_v9", "stream")


def preset_gold_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preset: presets.Preset | None = None,
) -> DataFrame:
    """Load the preset's silver and gold tables, deduplicated by key, and return the gold table."""
    warehouse = output_warehouse(spark, output_dir)
    flows = read_flows(spark, data_dir)
    return loads.load_preset(warehouse, flows, preset or presets.build_flow_preset())


PRESET_GOLD_LOAD_SQL = sql.gold_rows(f"({DEDUPE_FLOWS_SQL})", "stream")


def preset_registry_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry: Path = presets.DEVICE_REGISTRY_PATH,
) -> DataFrame:
    """Load all registry presets and return the first gold table (logs and traps by default)."""
    warehouse = output_warehouse(spark, output_dir)
    reader = partial(read_table, spark, data_dir)
    gold_tables = loads.load_registry(
        warehouse, reader, presets.read_registry(registry)
    )
    return next(iter(gold_tables.values()))


PRESET_REGISTRY_LOAD_SQL = f"""
    SELECT 'event_logs' AS metadata__log_name, {sql.INGESTION_MILLIS} AS time, source AS device__ip,
        msg_id AS metadata__event_code,
        CASE WHEN severity BETWEEN 0 AND 7 THEN [6, 5, 5, 4, 3, 2, 1, 1][severity + 1] ELSE 0 END
            AS severity_id,
        message, structured_data AS raw_data
    FROM (
        SELECT DISTINCT ON (ingestion_time, source, msg_id, message) *
        FROM event_logs ORDER BY COLUMNS(*) DESC NULLS LAST
    )
    UNION ALL
    SELECT 'snmp_traps', {sql.INGESTION_MILLIS}, agent_address, trap_oid, 0, trap_name, varbinds
    FROM (
        SELECT DISTINCT ON (ingestion_time, agent_address, trap_oid, varbinds) *
        FROM snmp_traps ORDER BY COLUMNS(*) DESC NULLS LAST
    )
"""


def preset_preview(
    spark: SparkSession,
    data_dir: str,
    preset: presets.Preset | None = None,
    rows: int = 1000,
) -> DataFrame:
    """Return silver rows for the latest flows; register all three stages as `preview_*` views."""
    preset = preset or presets.build_flow_preset("batch")
    return presets.preview_mapping(read_flows(spark, data_dir), preset, rows).silver


PRESET_PREVIEW_SQL = sql.silver_rows(
    "(FROM netflow_v9 ORDER BY ingestion_time DESC, COLUMNS(*) LIMIT 1000)", "batch"
)


def largest_gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 flat OCSF events by bytes transferred."""
    gold_df = (
        presets.build_flow_preset("batch").stages(read_flows(spark, data_dir)).gold
    )
    return ocsf.largest_gold_events(gold_df)


LARGEST_GOLD_EVENTS_SQL = f"""
    SELECT * FROM (SELECT * EXCLUDE (raw_data) FROM ({sql.gold_rows("netflow_v9", "batch")}))
    ORDER BY traffic__bytes_in DESC, COLUMNS(*) LIMIT 10
"""


def compare_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row count, total bytes and distinct sources between the nested and flat layouts."""
    events = read_events(spark, data_dir, "batch")
    return health.compare_layouts(events, silver_flows(spark, data_dir))


COMPARE_LAYOUTS_SQL = f"""
    SELECT unnest(['nested', 'flat']) AS approach, count(*) AS row_count, {sql.TOTAL_BYTES},
        count(DISTINCT src_ip) AS unique_sources
    FROM netflow_v9
"""
