"""Queries on the devices that send telemetry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import devices, outages, templates, traps
from flowsift.queries import sql
from flowsift.queries.snapshot import (
    now,
    read_flows,
    read_logs,
    read_raw_tables,
    read_traps,
)
from flowsift.sources.tables import read_table


def export_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flow records lost in transit for each export engine."""
    return devices.export_loss(read_table(spark, data_dir, "netflow_packets"))


EXPORT_LOSS_SQL = f"""
    WITH gaps AS (
        SELECT *, (sequence - lag(sequence + record_count) OVER (
            PARTITION BY agent_host, engine_type, engine_id
            ORDER BY seconds, nanoseconds, sequence, record_count) + 8589934592) % 4294967296 AS gap
        FROM (SELECT DISTINCT ON (agent_host, packet) * FROM ({sql.VALID_PACKETS}))
    )
    SELECT agent_host, engine_type, engine_id, count(*) AS packets,
        sum(record_count)::BIGINT AS records,
        coalesce(sum(gap) FILTER (gap <= 1000000), 0)::BIGINT AS lost_records,
        count(*) FILTER (gap > 1000000) AS restarts,
        lost_records / nullif(lost_records + records, 0) AS loss_rate
    FROM gaps GROUP BY 1, 2, 3
"""


def exporter_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid flow counts and ingestion lag for each router."""
    return devices.exporter_quality(read_flows(spark, data_dir))


EXPORTER_QUALITY_SQL = f"""
    SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_ms,
        lags[(99 * len(lags) + 99) // 100] AS p99_lag_ms
    FROM (
        SELECT agent_host, count(*) AS flow_count,
            count(*) FILTER ('' IN (coalesce(src_ip, ''), coalesce(dst_ip, ''))) AS no_address,
            count(*) FILTER (coalesce(src_port, -1) NOT BETWEEN 0 AND 65535
                OR coalesce(dst_port, -1) NOT BETWEEN 0 AND 65535) AS bad_port,
            count(*) FILTER (coalesce(in_bytes, 0) < 1 OR coalesce(in_packets, 0) < 1)
                AS bad_counters,
            count(*) FILTER (coalesce(flow_end_ms < flow_start_ms, true)) AS bad_flow_times,
            count(*) FILTER (ingestion_time IS NULL) AS no_ingestion_time,
            list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
        FROM (SELECT *, try({sql.INGESTION_MILLIS} - flow_end_ms) AS lag FROM netflow_v9)
        GROUP BY agent_host
    )
"""


def device_silences(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find gaps of more than six hours in each device's telemetry."""
    return devices.device_silences(
        *read_raw_tables(spark, data_dir).values(), as_of or now()
    )


DEVICE_SILENCES_SQL = f"""
    WITH signs AS (
        SELECT agent_host AS device, ingestion_time AS seen FROM netflow_v9
        UNION SELECT source, ingestion_time FROM event_logs
        UNION SELECT agent_address, ingestion_time FROM snmp_traps
    ), gaps AS (
        SELECT device, seen AS silent_from,
            lead(seen) OVER (PARTITION BY device ORDER BY seen) AS silent_until,
            epoch_us(coalesce(silent_until, {sql.AS_OF})) - epoch_us(seen) AS micros
        FROM signs WHERE device <> '' AND seen <= {sql.AS_OF}
    )
    SELECT device, silent_from, silent_until, micros // 1000000 AS silent_seconds
    FROM gaps WHERE micros > 21600000000
"""


def link_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages per interface and flag flapping links."""
    return traps.link_outages(read_traps(spark, data_dir))


LINK_OUTAGES_SQL = f"""
    WITH links AS ({sql.LINK_TRAPS}), ended AS (
        SELECT agent_address, if_index, ingestion_time, (
            SELECT min(up.ingestion_time) FROM links up
            WHERE up.is_up AND up.agent_address = down.agent_address
                AND up.if_index = down.if_index AND up.ingestion_time >= down.ingestion_time
        ) AS up_at
        FROM links down WHERE NOT is_up
    ), outages AS (
        SELECT agent_address, if_index, min(ingestion_time) AS down_at, up_at
        FROM ended GROUP BY ALL
    )
    SELECT *, (epoch_us(up_at) - epoch_us(down_at)) // 1000000 AS outage_seconds,
        coalesce(down_at - lag(up_at) OVER (PARTITION BY agent_address, if_index ORDER BY down_at)
            <= INTERVAL 10 MINUTE, false) AS flapping
    FROM outages
"""


def trap_log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each trap with logs from the same device within one minute of it."""
    return traps.trap_log_correlation(
        read_traps(spark, data_dir), read_logs(spark, data_dir)
    )


TRAP_LOG_CORRELATION_SQL = """
    SELECT agent_address, trap_oid, trap_time, count(source) AS log_count,
        min(severity) AS worst_severity,
        first(message ORDER BY abs(epoch_us(ingestion_time) - epoch_us(trap_time)), ingestion_time,
            message) FILTER (message IS NOT NULL) AS nearest_message
    FROM (
        SELECT DISTINCT agent_address, trap_oid, ingestion_time AS trap_time
        FROM snmp_traps WHERE agent_address <> '' AND ingestion_time IS NOT NULL
    )
    LEFT JOIN event_logs ON source = agent_address
        AND abs(epoch_us(ingestion_time) - epoch_us(trap_time)) <= 60000000
    GROUP BY ALL
"""


def device_reboots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect device reboots from the uptime values in SNMP traps."""
    return traps.detect_device_reboots(read_traps(spark, data_dir))


DEVICE_REBOOTS_SQL = """
    SELECT agent_address, ingestion_time - to_milliseconds(10 * trap_timestamp) AS booted_at,
        lag(ingestion_time) OVER history AS last_trap_before,
        lag(trap_timestamp) OVER history // 100 AS uptime_seconds_before,
        lead(ingestion_time) OVER history IS NOT NULL AS confirmed
    FROM (SELECT DISTINCT agent_address, ingestion_time, trap_timestamp FROM snmp_traps)
    WHERE agent_address <> '' AND ingestion_time IS NOT NULL
        AND trap_timestamp BETWEEN 0 AND 4294967295
    WINDOW history AS (PARTITION BY agent_address ORDER BY ingestion_time, trap_timestamp)
    QUALIFY least(booted_at, lead(booted_at) OVER history) > last_trap_before
        AND last_trap_before + to_milliseconds(10 * (4294967296 - lag(trap_timestamp) OVER history))
            > ingestion_time
"""


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock skew relative to the collector from its log timestamps."""
    return devices.device_clock_skew(read_logs(spark, data_dir))


DEVICE_CLOCK_SKEW_SQL = """
    SELECT device, offsets[(5 * len(offsets) + 99) // 100] AS p05_offset_seconds,
        offsets[(len(offsets) + 1) // 2] AS median_offset_seconds,
        offsets[(95 * len(offsets) + 99) // 100] AS p95_offset_seconds,
        abs(median_offset_seconds) > 60 AS is_skewed
    FROM (
        SELECT source AS device, list_sort(list(
            floor((epoch_us(event_timestamp) - epoch_us(ingestion_time)) / 1e6)::BIGINT)) AS offsets
        FROM event_logs
        WHERE source <> '' AND event_timestamp IS NOT NULL AND ingestion_time IS NOT NULL
        GROUP BY ALL
    )
"""


def log_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five-minute intervals in which a device's log volume far exceeds its baseline."""
    return devices.log_bursts(read_logs(spark, data_dir))


LOG_BURSTS_SQL = """
    WITH kinds AS (
        SELECT source AS device, time_bucket(INTERVAL 5 MINUTE, ingestion_time) AS interval_start,
            msg_id, count(*) AS n
        FROM event_logs WHERE source <> '' AND ingestion_time IS NOT NULL GROUP BY ALL
    )
    SELECT device, interval_start, sum(n)::BIGINT AS messages,
        first(msg_id ORDER BY n DESC, msg_id NULLS FIRST) AS commonest_msg_id,
        coalesce(avg(sum(n)) OVER (PARTITION BY device ROWS BETWEEN UNBOUNDED PRECEDING
            AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0) AS usual_messages
    FROM kinds GROUP BY device, interval_start
    QUALIFY messages >= 20 AND messages > 5 * usual_messages
"""


def syslog_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log message templates, count them per device, and flag rare and new ones."""
    return templates.syslog_templates(read_logs(spark, data_dir))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize link traffic in the hour before each outage; count senders inactive during it."""
    return outages.outage_impact(
        read_traps(spark, data_dir), read_flows(spark, data_dir)
    )


OUTAGE_IMPACT_SQL = f"""
    SELECT agent_address, if_index, down_at, up_at, count(f.ingestion_time) AS flow_count,
        coalesce(sum(in_bytes), 0)::BIGINT AS total_bytes,
        count(DISTINCT nullif(src_ip, '')) AS senders,
        count(DISTINCT nullif(src_ip, '')) FILTER (NOT EXISTS (
            FROM netflow_v9 later WHERE later.src_ip = f.src_ip AND later.ingestion_time >= down_at
                AND (up_at IS NULL OR later.ingestion_time < up_at)
        )) AS silent_senders
    FROM ({LINK_OUTAGES_SQL})
    LEFT JOIN netflow_v9 f ON agent_host = agent_address AND if_index IN (input_snmp, output_snmp)
        AND f.ingestion_time >= down_at - INTERVAL 1 HOUR AND f.ingestion_time < down_at
    GROUP BY 1, 2, 3, 4
"""
