"""Threat hunting queries that detect patterns over time or correlate flows with logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_present, is_private, is_public
from flowsift.functions.services import ADMIN_PORTS, has_dst_port
from flowsift.operators.detections import port_scanners
from flowsift.sources.scratch import materialize
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

SYN, ACK = 2, 16


def internal_flows(flows: DataFrame) -> DataFrame:
    """Return flows between two different internal hosts."""
    hosts_differ = F.col("src_ip") != F.col("dst_ip")
    return flows.filter(is_private("src_ip") & is_private("dst_ip") & hosts_differ)


def admin_flows(flows: DataFrame) -> DataFrame:
    """Return flows from one internal host to a remote administration port on another."""
    return internal_flows(flows.filter(has_dst_port(ADMIN_PORTS)))


def lateral_movement(flows: DataFrame, max_new_targets: int = 5) -> DataFrame:
    """Return days on which a host had admin flows to over `max_new_targets` first-time targets."""
    daily_connections = (
        admin_flows(flows)
        .filter(F.col("ingestion_time").isNotNull())
        .groupBy("src_ip", "dst_ip", times.utc_day("ingestion_time").alias("day"))
        .agg(
            F.count("*").alias("flows"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )
    first_day = F.min("day").over(Window.partitionBy("src_ip", "dst_ip"))
    return (
        daily_connections.withColumn("is_new", F.col("day") == first_day)
        .groupBy("src_ip", "day")
        .agg(
            F.count_if("is_new").alias("new_targets"),
            F.count("*").alias("targets"),
            F.sum("flows").alias("flow_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("new_targets") > max_new_targets)
    )


def beaconing(
    flows: DataFrame, min_connections: int = 10, max_variation: float = 0.1
) -> DataFrame:
    """Detect internal hosts that connect to the same external service at near-regular intervals.

    Each source port counts as one connection, so the number of ports bounds the size of each group.
    `gap_variation` is the intervals' coefficient of variation (standard deviation / mean).
    """
    group_cols = ("src_ip", "dst_ip", "dst_port")
    connections = (
        flows.filter(is_private("src_ip") & is_public("dst_ip"))
        .filter(
            "src_port IS NOT NULL AND dst_port IS NOT NULL AND flow_start_ms IS NOT NULL"
        )
        .groupBy(*group_cols, "src_port")
        .agg(F.min("flow_start_ms").alias("start"))
    )
    window = Window.partitionBy(*group_cols).orderBy("start")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_ms = F.col("start").cast("double")
    gaps = connections.withColumns(
        {
            "connections": F.count("*").over(unbounded_window),
            "span": F.max(start_ms).over(unbounded_window)
            - F.min(start_ms).over(unbounded_window),
            "gap": start_ms - F.lag(start_ms).over(window),
        }
    )
    mean_gap = F.col("mean_gap_ms")
    return (
        gaps.filter((F.col("connections") >= min_connections) & (F.col("span") > 0))
        .withColumn("mean_gap_ms", F.col("span") / (F.col("connections") - 1))
        .groupBy(*group_cols, "connections", "mean_gap_ms")
        .agg(
            (F.sqrt(F.avg(F.pow(F.col("gap") - mean_gap, 2))) / mean_gap).alias(
                "gap_variation"
            ),
            F.min("start").alias("first_start_ms"),
            F.max("start").alias("last_start_ms"),
        )
        .filter(F.col("gap_variation") < max_variation)
    )


def host_sweeps(flows: DataFrame, max_targets: int = 20) -> DataFrame:
    """Return hours in which a source probed one port on more than `max_targets` internal hosts."""
    is_syn_only = F.col("tcp_flags").bitwiseAND(SYN | ACK) == SYN
    return (
        flows.filter(is_private("dst_ip") & is_present("src_ip"))
        .filter("dst_port IS NOT NULL AND ingestion_time IS NOT NULL")
        .groupBy(
            "src_ip",
            "dst_port",
            times.truncate("ingestion_time", times.HOUR).alias("hour"),
        )
        .agg(
            F.count_distinct("dst_ip").alias("targets"),
            F.count("*").alias("flow_count"),
            F.count_if(is_syn_only).alias("syn_only_flows"),
        )
        .filter(F.col("targets") > max_targets)
    )


def scanner_log_mentions(
    flows: DataFrame, logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarize log mentions of each port scanner: message count, device count and worst severity.

    Messages are tokenized into sequences of digits and dots, which allows an equi-join and prevents
    10.0.0.5 from matching inside 10.0.0.53. Only tokens that match a scanner's address are counted.
    """
    scanners = port_scanners(flows.filter(is_present("src_ip")), thresholds)
    scanners = materialize(scanners.select("src_ip", "unique_dst_ports"))
    tokens = F.regexp_extract_all("message", F.lit(r"(?<![0-9.])(?:\.*+[0-9]++)++"), 0)
    mentions = (
        logs.withColumn("src_ip", F.explode(F.array_distinct(tokens)))
        .join(scanners, "src_ip", "left_semi")
        .groupBy("src_ip")
        .agg(
            F.count("*").alias("log_count"),
            F.count_distinct(F.when(is_present("source"), F.col("source"))).alias(
                "device_count"
            ),
            F.min("severity").alias("worst_severity"),
            F.min("ingestion_time").alias("first_logged"),
            F.max("ingestion_time").alias("last_logged"),
        )
    )
    return scanners.join(mentions, "src_ip", "left").fillna(
        0, ["log_count", "device_count"]
    )
