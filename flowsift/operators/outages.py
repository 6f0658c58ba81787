"""Link outage impact analysis: pre-outage interface traffic and senders that became inactive."""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_present
from flowsift.operators.bloom import filter_candidates
from flowsift.operators.traps import INTERFACE_KEY, link_outages
from flowsift.sources.scratch import materialize

_OUTAGE = [*INTERFACE_KEY, "down_at"]
_ROWS_PER_TASK = 500_000


def outage_impact(
    traps: DataFrame, flows: DataFrame, lookback: timedelta = times.HOUR
) -> DataFrame:
    """Aggregate flows, bytes and senders on each outage's interface over the preceding `lookback`.

    `silent_senders` counts those that sent nothing through any router while the link was down.
    Flows are joined to outages on interface and time bucket to avoid a range join.
    """
    outages = materialize(link_outages(traps).select(*_OUTAGE, "up_at"))
    valid_flows = flows.filter(F.col("ingestion_time").isNotNull())
    flow_time = F.col("ingestion_time")
    interface_flows = valid_flows.select(
        F.col("agent_host").alias("agent_address"),
        F.explode(F.array_distinct(F.array("input_snmp", "output_snmp"))).alias(
            "if_index"
        ),
        times.bucket_index(flow_time, lookback).alias("slot"),
        "src_ip",
        "in_bytes",
        flow_time,
    )
    down_bucket = times.bucket_index("down_at", lookback)
    outage_buckets = outages.withColumn(
        "slot", F.explode(F.array(down_bucket - 1, down_bucket))
    )
    join_key_hash = F.xxhash64("agent_address", F.col("if_index").cast("long"), "slot")
    sender_totals = materialize(
        outage_buckets.join(
            filter_candidates(interface_flows, outage_buckets, join_key_hash),
            [*INTERFACE_KEY, "slot"],
        )
        .filter(
            (flow_time >= times.add_interval("down_at", -lookback))
            & (flow_time < F.col("down_at"))
        )
        .groupBy(*outages.columns, "src_ip")
        .agg(F.count("*").alias("flows"), F.sum("in_bytes").alias("bytes"))
    )
    is_silent = F.col("next_flow").isNull() | (F.col("next_flow") >= F.col("up_at"))
    impact = (
        _with_next_flow(sender_totals, valid_flows.filter(is_present("src_ip")))
        .groupBy(*_OUTAGE)
        .agg(
            F.sum("flows").alias("flow_count"),
            F.sum("bytes").alias("total_bytes"),
            F.count_if(is_present("src_ip")).alias("senders"),
            F.count_if(is_present("src_ip") & is_silent).alias("silent_senders"),
        )
    )
    return outages.join(impact, _OUTAGE, "left").fillna(0)


def _with_next_flow(sender_totals: DataFrame, flows: DataFrame) -> DataFrame:
    """Add `next_flow`, the timestamp of the first flow from `src_ip` at or after `down_at`.

    The lookup checks the same minute, then the first flow of each later minute, so no task has to
    sort all the flows of a high-volume sender. The partition count scales with the row count to
    limit task size.
    """
    senders = sender_totals.filter(is_present("src_ip"))
    flow_times = flows.select("src_ip", F.col("ingestion_time").alias("sent_at"))
    n_cores = flows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, ceil((senders.count() + flow_times.count()) / _ROWS_PER_TASK)
    )

    event_time = F.coalesce("sent_at", "down_at")
    is_outage_row = F.col("down_at").isNotNull()
    minute_window = Window.partitionBy("src_ip", "minute").orderBy(
        F.desc("moment"), F.desc("sent_at")
    )
    rest_of_minute = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sender_window = Window.partitionBy("src_ip").orderBy(F.desc("minute"))
    later_minutes = sender_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        filter_candidates(flow_times, senders, F.xxhash64("src_ip"))
        .unionByName(senders, allowMissingColumns=True)
        .withColumns(
            {
                "moment": event_time,
                "minute": times.bucket_index(event_time, times.MINUTE),
            }
        )
        .repartition(n_partitions, "src_ip", "minute")
        .withColumns(
            {
                "soon": F.min("sent_at").over(rest_of_minute),
                "earlier": F.lead("moment").over(minute_window),
            }
        )
        .filter(is_outage_row | F.col("earlier").isNull())
        .select(*sender_totals.columns, "minute", "soon")
        .repartition(n_partitions, "src_ip")
        .withColumn("next_flow", F.coalesce("soon", F.min("soon").over(later_minutes)))
        .filter(is_outage_row)
        .unionByName(
            sender_totals.filter("coalesce(src_ip, '') = ''"), allowMissingColumns=True
        )
    )
