"""Detect hourly traffic spikes and identify the services that caused them.

Global statistics use an unpartitioned window. It holds one row per calendar hour (8,784 for a
leap year), regardless of the size of the flow table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.numbers import rounded_ratio
from flowsift.operators.traffic import aggregate_by_hour
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Status labels shown to analysts. The emoji are part of the values.
ANOMALY = "🔴 Anomaly"
WARNING = "🟠 Warning"
NORMAL = "🟢 Normal"


def _with_deviation_stats(
    hourly_df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add struct `output_col` with the `excess` over the mean and the sample standard `deviation`.

    Both are scaled by `n`, the number of values. This keeps the excess exact for integers, so
    rounding errors never flag an hour that equals the mean.
    """
    global_window = Window.partitionBy()
    n = F.count(value).over(global_window)
    total = F.sum(value).over(global_window)
    excess = F.col(output_col)
    variance = F.try_divide(F.sum(F.pow(excess, 2)).over(global_window), n - 1)
    stats = F.struct(
        excess.alias("excess"),
        F.sqrt(variance).alias("deviation"),
        n.alias("n"),
        total.alias("sum"),
    )
    return hourly_df.withColumn(output_col, value * n - total).withColumn(
        output_col, stats
    )


def _exceeds_deviations(stats: Column, num_stddevs: float) -> Column:
    return stats["excess"] > num_stddevs * stats["deviation"]


def hourly_anomalies(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each hour by how far its flow count and volume exceed the mean. Dips are normal."""
    return classify_hourly_anomalies(aggregate_by_hour(flows), thresholds)


def classify_hourly_anomalies(
    hourly_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute `hourly_anomalies` from the output of `aggregate_by_hour`."""

    def classify(stats: Column) -> Column:
        return (
            F.when(_exceeds_deviations(stats, thresholds.anomaly_deviations), ANOMALY)
            .when(_exceeds_deviations(stats, thresholds.warning_deviations), WARNING)
            .otherwise(NORMAL)
        )

    hourly_df = hourly_df.drop("total_packets", "unique_dst_ips")
    stats_df = _with_deviation_stats(hourly_df, "count", F.col("flow_count"))
    stats_df = _with_deviation_stats(
        stats_df, "volume", F.round(F.col("total_gb") * 100).cast("long")
    )
    flow_stats = F.col("count")
    upper_threshold = (
        flow_stats["sum"] + thresholds.anomaly_deviations * flow_stats["deviation"]
    ) / flow_stats["n"]
    return stats_df.select(
        *hourly_df.columns,
        rounded_ratio(flow_stats["sum"], flow_stats["n"], 0).alias("mean_flows"),
        F.round(upper_threshold).alias("upper_threshold"),
        classify(flow_stats).alias("flow_status"),
        classify(F.col("volume")).alias("bytes_status"),
    ).orderBy("hour")


def anomaly_drilldown(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, k: int = 5
) -> DataFrame:
    """For each hour with a flow count spike, return the `k` services furthest above their mean."""
    flows_with_hour = flows.filter(F.col("ingestion_time").isNotNull()).withColumn(
        "hour", times.truncate("ingestion_time", times.HOUR)
    )
    hourly_df = flows_with_hour.groupBy("hour").agg(F.count("*").alias("hour_flows"))
    anomalous_hours = (
        _with_deviation_stats(hourly_df, "count", F.col("hour_flows"))
        .filter(_exceeds_deviations(F.col("count"), thresholds.anomaly_deviations))
        .select(
            F.col("hour").alias("peak"), "hour_flows", F.col("count.n").alias("hours")
        )
    )
    # Non-anomalous hours all have a null `peak`, so they aggregate into one row per service. The
    # broadcast size is bounded by the number of calendar hours.
    service_key = ("dst_ip", "dst_port")
    service_counts = (
        flows_with_hour.join(
            F.broadcast(anomalous_hours), F.col("hour") == F.col("peak"), "left"
        )
        .groupBy(*service_key, *anomalous_hours.columns)
        .agg(F.count("*").alias("flow_count"))
        .withColumn(
            "all_flows", F.sum("flow_count").over(Window.partitionBy(*service_key))
        )
        .filter(F.col("peak").isNotNull())
    )
    excess = F.col("flow_count") * F.col("hours") - F.col("all_flows")
    rank_window = Window.partitionBy("peak").orderBy(
        excess.desc(), *map(F.asc_nulls_last, service_key)
    )
    return (
        service_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .select(
            F.col("peak").alias("hour"),
            "place",
            *service_key,
            "flow_count",
            (F.col("all_flows") / F.col("hours")).alias("usual_flows"),
            "hour_flows",
        )
    )
