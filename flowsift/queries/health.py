"""Queries that monitor telemetry ingestion health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import health
from flowsift.plans import runbook
from flowsift.queries import sql
from flowsift.queries.snapshot import (
    now,
    output_warehouse,
    read_flows,
    read_logs,
    read_raw_tables,
    read_traps,
)
from flowsift.schemas import RAW_TABLES


def validate_ingestion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the recent-activity reports and return each raw table's row count and freshness."""
    reports_dir = output_warehouse(spark, output_dir).folder("reports")
    flows, logs, traps = read_raw_tables(spark, data_dir, with_day=True).values()
    return runbook.validate_ingestion(flows, logs, traps, reports_dir, as_of or now())[
        "table_activity"
    ]


VALIDATE_INGESTION_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, max(ingestion_time) AS latest_record,
        count(*) FILTER ({sql.LAST_HOUR}) AS rows_last_hour
    FROM {table}
    """ for table in RAW_TABLES)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw table."""
    return health.row_counts(read_raw_tables(spark, data_dir))


ROW_COUNTS_SQL = f"SELECT table_name, row_count FROM ({VALIDATE_INGESTION_SQL})"


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingestion time for each raw table."""
    return health.freshness(read_raw_tables(spark, data_dir))


FRESHNESS_SQL = f"SELECT table_name, latest_record FROM ({VALIDATE_INGESTION_SQL})"


def recent_top_talkers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top 10 address pairs by bytes transferred in the last hour."""
    return health.recent_top_talkers(
        read_flows(spark, data_dir, with_day=True), as_of or now()
    )


RECENT_TOP_TALKERS_SQL = f"""
    SELECT src_ip, dst_ip, protocol_name, count(*) AS flow_count,
        {sql.TOTAL_BYTES}, {sql.TOTAL_PACKETS}
    FROM netflow_v9 WHERE {sql.LAST_HOUR}
    GROUP BY ALL ORDER BY total_bytes DESC, 1, 2, 3 LIMIT 10
"""


def syslog_by_severity(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count syslog messages in the last hour by severity and device."""
    return health.syslog_by_severity(
        read_logs(spark, data_dir, with_day=True), as_of or now()
    )


SYSLOG_BY_SEVERITY_SQL = f"""
    SELECT severity_name, hostname, count(*) AS event_count
    FROM event_logs WHERE {sql.LAST_HOUR} GROUP BY ALL
"""


def traps_by_type(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count SNMP traps in the last hour by trap name and device."""
    return health.traps_by_type(
        read_traps(spark, data_dir, with_day=True), as_of or now()
    )


TRAPS_BY_TYPE_SQL = f"""
    SELECT trap_name, agent_address, count(*) AS trap_count, max(ingestion_time) AS latest
    FROM snmp_traps WHERE {sql.LAST_HOUR} GROUP BY ALL
"""


def ingestion_rate(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count flow records ingested per minute over the last 30 minutes."""
    return health.ingestion_rate(
        read_flows(spark, data_dir, with_day=True), as_of or now()
    )


INGESTION_RATE_SQL = f"""
    SELECT time_bucket(INTERVAL 1 MINUTE, ingestion_time) AS minute, count(*) AS records
    FROM netflow_v9 WHERE ingestion_time > {sql.AS_OF} - INTERVAL 30 MINUTE GROUP BY ALL
"""


def latest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently ingested flows."""
    return health.latest_flows(read_flows(spark, data_dir))


LATEST_FLOWS_SQL = """
    SELECT * FROM (
        SELECT ingestion_time, src_ip, dst_ip, src_port, dst_port, protocol_name, in_bytes,
            in_packets, tcp_flags, next_hop, agent_host
        FROM netflow_v9
    )
    ORDER BY ingestion_time DESC, COLUMNS(*) LIMIT 20
"""
