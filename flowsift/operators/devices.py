"""Telemetry device health: export loss, data quality, reporting gaps, clock skew and log bursts."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_present
from flowsift.operators.sequences import exact_percentiles, with_adjacent_rows
from flowsift.sources.netflow_v5 import filter_valid_packets


def export_loss(packets: DataFrame, restart_gap: int = 1_000_000) -> DataFrame:
    """Count flow records lost in transit per export engine, based on sequence number gaps.

    A gap larger than `restart_gap` is treated as a counter reset. Datagrams captured more than
    once are deduplicated by SHA-256 digest, which avoids shuffling their payloads.
    """
    engine_key = ("agent_host", "engine_type", "engine_id")
    order_cols = ("seconds", "nanoseconds", "sequence", "count")
    headers = (
        filter_valid_packets(packets)
        .withColumns(
            {name: F.col(name).cast("int") for name in ("engine_type", "engine_id")}
        )
        .select(
            *engine_key, *order_cols, F.unhex(F.sha2("packet", 256)).alias("digest")
        )
        .distinct()
        .drop("digest")
    )
    expected_sequence = F.col("previous.sequence") + F.col("previous.count")
    gap = F.pmod(F.col("sequence") - expected_sequence, F.lit(2**32))
    lost_records = F.col("lost_records")
    return (
        with_adjacent_rows(headers, engine_key, order_cols, ["sequence", "count"])
        .groupBy(*engine_key)
        .agg(
            F.count("*").alias("packets"),
            F.sum("count").alias("records"),
            F.sum(F.when(gap <= restart_gap, gap).otherwise(0)).alias("lost_records"),
            F.count_if(gap > restart_gap).alias("restarts"),
        )
        .withColumn(
            "loss_rate", F.try_divide(lost_records, lost_records + F.col("records"))
        )
    )


def exporter_quality(flows: DataFrame) -> DataFrame:
    """Return counts of incomplete or invalid flows and the ingestion lag for each router.

    The lag percentiles are exact.
    """
    quality_checks = {
        "no_address": is_present("src_ip") & is_present("dst_ip"),
        "bad_port": F.col("src_port").between(0, 65535)
        & F.col("dst_port").between(0, 65535),
        "bad_counters": (F.col("in_bytes") >= 1) & (F.col("in_packets") >= 1),
        "bad_flow_times": F.col("flow_end_ms") >= F.col("flow_start_ms"),
        "no_ingestion_time": F.col("ingestion_time").isNotNull(),
    }
    failure_counts = flows.groupBy("agent_host").agg(
        F.count("*").alias("flow_count"),
        *(
            (F.count("*") - F.count_if(check)).alias(name)
            for name, check in quality_checks.items()
        ),
    )
    lags = flows.select(
        F.col("agent_host").alias("router"),
        F.try_subtract(F.unix_millis("ingestion_time"), "flow_end_ms").alias("lag"),
    )
    lag_percentiles = exact_percentiles(
        lags, "router", "lag", median_lag_ms=50, p99_lag_ms=99
    )
    join_condition = F.col("agent_host").eqNullSafe(F.col("router"))
    return failure_counts.join(lag_percentiles, join_condition, "left").drop("router")


def device_silences(
    flows: DataFrame,
    logs: DataFrame,
    traps: DataFrame,
    as_of: datetime | None = None,
    longer_than: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return periods in which a device sent no telemetry. `silent_until` is null if ongoing."""
    now = times.timestamp_or_now(as_of)
    sources = ((flows, "agent_host"), (logs, "source"), (traps, "agent_address"))
    activity = reduce(
        DataFrame.unionByName,
        (
            df.select(F.col(id_col).alias("device"), "ingestion_time")
            for df, id_col in sources
        ),
    )
    # Buckets are `longer_than` wide, so a qualifying gap cannot fall within a single bucket.
    # Only the first and last timestamp of each bucket are needed.
    buckets = (
        activity.filter(is_present("device") & (F.col("ingestion_time") <= now))
        .groupBy("device", times.bucket_index("ingestion_time", longer_than))
        .agg(
            F.min("ingestion_time").alias("first"),
            F.max("ingestion_time").alias("silent_from"),
        )
    )
    next_seen = F.lead("first").over(Window.partitionBy("device").orderBy("first"))
    gap_end = F.coalesce("silent_until", now)
    return (
        buckets.select("device", "silent_from", next_seen.alias("silent_until"))
        .filter(
            times.micros_between("silent_from", gap_end) > times.to_micros(longer_than)
        )
        .withColumn("silent_seconds", times.seconds_between("silent_from", gap_end))
    )


def device_clock_skew(
    logs: DataFrame, tolerance: timedelta = times.MINUTE
) -> DataFrame:
    """Return each device's clock offset from the collector in seconds (negative if behind).

    The median is robust to late-arriving messages. The 5th and 95th percentiles reveal clocks
    that were skewed for only part of the time.
    """
    offsets = logs.filter(is_present("source")).select(
        F.col("source").alias("device"),
        times.seconds_between("ingestion_time", "event_timestamp").alias("offset"),
    )
    percentiles = {
        "p05_offset_seconds": 5,
        "median_offset_seconds": 50,
        "p95_offset_seconds": 95,
    }
    return exact_percentiles(offsets, "device", "offset", **percentiles).withColumn(
        "is_skewed", F.abs("median_offset_seconds") > tolerance.total_seconds()
    )


def log_bursts(
    logs: DataFrame,
    interval: timedelta = timedelta(minutes=5),
    min_messages: int = 20,
    factor: int = 5,
) -> DataFrame:
    """Return intervals in which a device's message count exceeds `factor` times its baseline.

    The baseline is the mean count over the device's other non-empty intervals, or 0 if there are
    none. Each row includes the interval's most frequent message ID.
    """
    interval_start = times.truncate("ingestion_time", interval).alias("interval_start")
    top_msg_id = F.min(F.struct(-F.col("count"), "msg_id"))["msg_id"]
    interval_counts = (
        logs.filter(is_present("source") & F.col("ingestion_time").isNotNull())
        .groupBy(F.col("source").alias("device"), interval_start, "msg_id")
        .count()
        .groupBy("device", "interval_start")
        .agg(F.sum("count").alias("messages"), top_msg_id.alias("commonest_msg_id"))
    )
    # Each window partition has at most one row per interval, regardless of log volume.
    window = Window.partitionBy("device")
    messages = F.col("messages")
    baseline = F.try_divide(
        F.sum(messages).over(window) - messages, F.count("*").over(window) - 1
    )
    return interval_counts.withColumn("usual_messages", F.zeroifnull(baseline)).filter(
        (messages >= min_messages) & (messages > factor * F.col("usual_messages"))
    )
