"""Pre-aggregation of flows and events into small summary tables shared by many reports.

A summary keeps its source's column names, sums the counters, and adds a `merged` struct describing
the source rows in each group. A report that uses the aggregate expressions in this module returns
the same result on a summary as on the source, provided the summary has its grouping columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.schemas import CONVERSATION_KEY

EVENT_LABELS = ("activity_name", "category_name", "class_name", "severity", "status")


def flow_count(df: DataFrame) -> Column:
    """Return an aggregate expression that counts flows in raw or pre-aggregated data."""
    if "merged" in df.columns:
        return F.coalesce(F.sum("merged.flows"), F.lit(0))
    return F.count("*")


def flow_count_with_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that counts flows with a non-null byte count."""
    return (
        F.sum("merged.sized_flows") if "merged" in df.columns else F.count("in_bytes")
    )


def min_flow_time(df: DataFrame, time_col: Column | str = "ingestion_time") -> Column:
    """Return an aggregate expression for the earliest flow timestamp."""
    return F.min("merged.earliest" if "merged" in df.columns else time_col)


def max_flow_time(df: DataFrame, time_col: Column | str = "ingestion_time") -> Column:
    """Return an aggregate expression for the latest flow timestamp."""
    return F.max("merged.latest" if "merged" in df.columns else time_col)


def aggregate_by_conversation(flows: DataFrame) -> DataFrame:
    """Aggregate flows by source, destination, destination port and protocol name."""
    return _aggregate_flows(flows, *CONVERSATION_KEY)


def aggregate_by_protocol_and_hour(flows: DataFrame) -> DataFrame:
    """Aggregate flows by protocol name and `ingestion_time` truncated to the hour."""
    hour = times.truncate("ingestion_time", times.HOUR).alias("ingestion_time")
    return _aggregate_flows(flows, "protocol_name", hour)


def aggregate_events_by_conversation(events: DataFrame) -> DataFrame:
    """Aggregate events by conversation, direction and labels.

    The output keeps the nested structure, with source ports set to null.
    """

    def select_fields(struct_col: str, *fields: str) -> Column:
        return F.struct(*(F.col(struct_col)[name].alias(name) for name in fields))

    group_cols = {
        "src_endpoint": select_fields("src_endpoint", "ip").withField(
            "port", F.lit(None).cast("int")
        ),
        "dst_endpoint": select_fields("dst_endpoint", "ip", "port"),
        "connection_info": select_fields(
            "connection_info", "protocol_name", "direction"
        ),
        "metadata": select_fields("metadata", "product"),
    }
    counters = (
        F.sum(f"traffic.{name}").alias(name) for name in ("bytes_in", "packets_in")
    )
    summary = _summary_struct("traffic.bytes_in", F.timestamp_millis("time"))
    grouped = events.withColumns(group_cols).groupBy(*EVENT_LABELS, *group_cols)
    return grouped.agg(F.struct(*counters).alias("traffic"), summary)


def _aggregate_flows(flows: DataFrame, *keys: Column | str) -> DataFrame:
    counters = (F.sum(name).alias(name) for name in ("in_bytes", "in_packets"))
    return flows.groupBy(*keys).agg(
        *counters, _summary_struct("in_bytes", F.col("ingestion_time"))
    )


def _summary_struct(bytes_col: str, time_col: Column) -> Column:
    return F.struct(
        F.count("*").alias("flows"),
        F.count(bytes_col).alias("sized_flows"),
        F.min(time_col).alias("earliest"),
        F.max(time_col).alias("latest"),
    ).alias("merged")
