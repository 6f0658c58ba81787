"""Deduplicate flow records and merge periodic records into connection sessions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_present
from flowsift.functions.numbers import floor_div
from flowsift.operators.sequences import move_key_first, assign_run_ids
from flowsift.schemas import FLOW_KEY, FLOWS

FIVE_TUPLE = ("src_ip", "dst_ip", "src_port", "dst_port", "protocol")
CONNECTION_KEY = ("agent_host", *FIVE_TUPLE)


def dedupe_flows(flows: DataFrame, key_cols: Sequence[str] = FLOW_KEY) -> DataFrame:
    """Keep one complete row per key, with the key's input row count in `copies`.

    The retained row is the maximum by its non-key columns in schema order, nulls lowest, so the
    result is independent of input order. Partial aggregation merges duplicates before the shuffle.
    """
    value_cols = [name for name in flows.columns if name not in key_cols]
    return (
        flows.groupBy(*key_cols)
        .agg(
            F.max(F.struct(*value_cols)).alias("survivor"), F.count("*").alias("copies")
        )
        .select(*key_cols, "survivor.*", "copies")
        .select(*flows.columns, "copies")
    )


def drop_resent_flows(
    flows: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Remove resends, which differ from their original only in `ingestion_time`.

    A row is a resend if a matching row, retained or not, arrived at most `max_gap` before it.
    `copies` counts each retained row and its resends. Duplicates are pre-aggregated by time bucket,
    so groups stay small even for a flow that is resent continuously.
    """
    key_cols = [name for name in FLOWS.names if name != "ingestion_time"]
    ingestion_micros = F.unix_micros("ingestion_time")
    intervals = flows.groupBy(
        *key_cols, times.bucket_index("ingestion_time", max_gap)
    ).agg(
        F.min(ingestion_micros).alias("start"),
        F.max(ingestion_micros).alias("end"),
        F.count("*").alias("copies"),
    )
    return (
        assign_run_ids(
            intervals, move_key_first("src_port", key_cols), times.to_micros(max_gap)
        )
        .groupBy(*key_cols, "run")
        .agg(
            F.timestamp_micros(F.min("start")).alias("ingestion_time"),
            F.sum("copies").alias("copies"),
        )
        .select(*FLOWS.names, "copies")
    )


def sessionize_flows(
    flows: DataFrame, idle_timeout: timedelta = timedelta(seconds=15)
) -> DataFrame:
    """Group each connection's records into sessions that end after `idle_timeout` of inactivity.

    Records with the same start and end are deduplicated, keeping the maximum of each counter. They
    are pre-aggregated by time bucket before sorting, so groups stay small even for the busiest
    connection.
    """
    idle_timeout_ms = times.to_millis(idle_timeout)
    records = (
        flows.filter(F.col("flow_end_ms") >= F.col("flow_start_ms"))
        .withColumnsRenamed({"flow_start_ms": "start", "flow_end_ms": "end"})
        .groupBy(*CONNECTION_KEY, "start", "end")
        .agg(
            F.max("in_bytes").alias("total_bytes"),
            F.max("in_packets").alias("total_packets"),
        )
        .withColumn("records", F.lit(1))
    )
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(
            F.sum(name).alias(name)
            for name in ("records", "total_bytes", "total_packets")
        ),
    ]
    intervals = records.groupBy(
        *CONNECTION_KEY, floor_div(F.col("start"), idle_timeout_ms)
    ).agg(*agg_exprs)
    return (
        assign_run_ids(
            intervals, move_key_first("src_port", CONNECTION_KEY), idle_timeout_ms
        )
        .groupBy(*CONNECTION_KEY, "run")
        .agg(*agg_exprs)
        .drop("run")
        .withColumnsRenamed({"start": "start_ms", "end": "end_ms"})
    )


def double_counted_traffic(flows: DataFrame) -> DataFrame:
    """Measure how much of each router's traffic was also reported by another router on the path.

    Flows are matched on five-tuple, start and end. Each is attributed to the router with the lowest
    address and marked `redundant` at the others. Network-wide totals are overstated by that amount.
    """
    key_cols = ("flow_start_ms", "flow_end_ms", *FIVE_TUPLE)
    router_flows = (
        flows.filter(is_present("agent_host"))
        .dropna(subset=["flow_start_ms", "flow_end_ms"])
        .groupBy(*key_cols, "agent_host")
        .agg(F.max("in_bytes").alias("size"))
    )
    flow_window = Window.partitionBy(*key_cols)
    return (
        router_flows.withColumns(
            {
                "shared": F.count("*").over(flow_window) > 1,
                "redundant": F.col("agent_host")
                > F.min("agent_host").over(flow_window),
            }
        )
        .groupBy("agent_host")
        .agg(
            F.count("*").alias("distinct_flows"),
            F.count_if("shared").alias("shared_flows"),
            F.count_if("redundant").alias("redundant_flows"),
            F.zeroifnull(F.sum(F.when(F.col("redundant"), F.col("size")))).alias(
                "redundant_bytes"
            ),
        )
    )
