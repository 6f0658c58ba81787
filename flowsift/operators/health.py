"""Data freshness checks and reconciliation of derived tables against their sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.numbers import gigabytes
from flowsift.operators.ocsf import event_time
from flowsift.operators.ranking import filter_top_k_candidates, sort_descending, top_k
from flowsift.operators.summaries import min_flow_time, flow_count, max_flow_time


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column with each one's key."""
    labelled = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def is_recent(as_of: datetime | None, lookback: timedelta) -> Column:
    """Return whether a row was ingested strictly after `as_of` (default: now) minus `lookback`."""
    return F.col("ingestion_time") > _lookback_start(as_of, lookback)


def filter_recent(
    df: DataFrame, as_of: datetime | None, lookback: timedelta
) -> DataFrame:
    """Filter to rows matching `is_recent`, pruning older partitions if there is a `day` column."""
    if "day" in df.columns:
        df = df.filter(F.col("day") >= times.utc_day(_lookback_start(as_of, lookback)))
    return df.filter(is_recent(as_of, lookback))


def _lookback_start(as_of: datetime | None, lookback: timedelta) -> Column:
    return times.add_interval(times.timestamp_or_now(as_of), -lookback)


def table_activity(
    tables: Mapping[str, DataFrame],
    as_of: datetime | None = None,
    lookback: timedelta = times.HOUR,
) -> DataFrame:
    """Return the row count, latest ingestion time and recent row count for each table."""
    metrics = (
        F.count("*").alias("row_count"),
        F.max("ingestion_time").alias("latest_record"),
        F.count_if(is_recent(as_of, lookback)).alias("rows_last_hour"),
    )
    return union_with_label({name: df.agg(*metrics) for name, df in tables.items()})


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count for each table."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()}
    )


def freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the latest ingestion time for each table, or null if nothing has been ingested."""
    return table_activity(tables).select("table_name", "latest_record")


def recent_top_talkers(
    flows: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = times.HOUR,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` (source, destination, protocol) groups by bytes in the lookback window."""
    group_cols = ("src_ip", "dst_ip", "protocol_name")
    totals = (
        filter_recent(flows, as_of, lookback)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("flow_count"),
            F.sum("in_bytes").alias("total_bytes"),
            F.sum("in_packets").alias("total_packets"),
        )
    )
    return top_k(totals, k, "total_bytes", group_cols)


def syslog_by_severity(
    logs: DataFrame, as_of: datetime | None = None, lookback: timedelta = times.HOUR
) -> DataFrame:
    """Count recent messages by severity and device, sorted by descending count."""
    grouped = filter_recent(logs, as_of, lookback).groupBy("severity_name", "hostname")
    return sort_descending(
        grouped.agg(F.count("*").alias("event_count")), "event_count"
    )


def traps_by_type(
    traps: DataFrame, as_of: datetime | None = None, lookback: timedelta = times.HOUR
) -> DataFrame:
    """Count recent traps by trap name and device, sorted by descending count."""
    grouped = filter_recent(traps, as_of, lookback).groupBy(
        "trap_name", "agent_address"
    )
    counts = grouped.agg(
        F.count("*").alias("trap_count"), F.max("ingestion_time").alias("latest")
    )
    return sort_descending(counts, "trap_count")


def ingestion_rate(
    df: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Count records ingested per minute in the lookback window. Empty minutes are omitted."""
    return (
        filter_recent(df, as_of, lookback)
        .groupBy(times.truncate("ingestion_time", times.MINUTE).alias("minute"))
        .agg(F.count("*").alias("records"))
        .orderBy("minute")
    )


def latest_flows(flows: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most recently ingested flows."""
    columns = (
        "ingestion_time src_ip dst_ip src_port dst_port protocol_name in_bytes in_packets "
        "tcp_flags next_hop agent_host"
    ).split()
    return top_k(
        filter_top_k_candidates(flows, k, "ingestion_time").select(*columns),
        k,
        "ingestion_time",
    )


def reconcile_counts(flows: DataFrame, events: DataFrame) -> DataFrame:
    """Return row counts for the source flow table and the target OCSF table."""
    return row_counts({"netflow_v9 (source)": flows, "netflow_ocsf (target)": events})


def table_health(flows: DataFrame, events: DataFrame) -> DataFrame:
    """Return row count, time range and traffic volume for raw flows and streamed OCSF events."""

    def summarize(df: DataFrame, time_col: Column, bytes_col: str) -> DataFrame:
        return df.agg(
            flow_count(df).alias("total_rows"),
            min_flow_time(df, time_col).alias("earliest_record"),
            max_flow_time(df, time_col).alias("latest_record"),
            gigabytes(F.sum(bytes_col)).alias("total_gb"),
        )

    return union_with_label(
        {
            "netflow_v9": summarize(flows, F.col("ingestion_time"), "in_bytes"),
            "netflow_ocsf_stream": summarize(events, event_time(), "traffic.bytes_in"),
        }
    )


def compare_layouts(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Return row, byte and distinct source counts for nested events and a preset's flat table.

    The counts should match between the two layouts.
    """

    def summarize(df: DataFrame, source_col: str, bytes_col: str) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            F.sum(bytes_col).alias("total_bytes"),
            F.count_distinct(source_col).alias("unique_sources"),
        )

    nested = summarize(events, "src_endpoint.ip", "traffic.bytes_in")
    return union_with_label(
        {"nested": nested, "flat": summarize(silver, "src_ip", "in_bytes")}, "approach"
    )


def records_by_sender(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return record count, total bytes and ingestion time range per device for each raw table."""

    def summarize(df: DataFrame) -> DataFrame:
        is_flow_table = "in_bytes" in df.columns
        return df.groupBy(
            F.col("agent_host" if is_flow_table else "source").alias("sender")
        ).agg(
            F.count("*").alias("records"),
            F.sum("in_bytes" if is_flow_table else F.lit(None).cast("long")).alias(
                "total_bytes"
            ),
            F.min("ingestion_time").alias("first_record"),
            F.max("ingestion_time").alias("latest_record"),
        )

    return union_with_label({name: summarize(df) for name, df in tables.items()})
