"""Model the daily baseline of internal hosts as a multivariate normal distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.addresses import is_private
from flowsift.functions.numbers import positive_sum
from flowsift.functions.times import utc_day

BASELINE_METRICS = ("flow_count", "total_bytes", "peers", "ports")


def aggregate_daily_host_metrics(flows: DataFrame) -> DataFrame:
    """Aggregate flow count, bytes sent, and distinct peers and ports by internal source and day."""
    return (
        flows.filter(is_private("src_ip") & F.col("ingestion_time").isNotNull())
        .groupBy("src_ip", utc_day("ingestion_time").alias("day"))
        .agg(
            F.count("*").alias("flow_count"),
            positive_sum("in_bytes").alias("total_bytes"),
            F.count_distinct("dst_ip").alias("peers"),
            F.count_distinct("dst_port").alias("ports"),
        )
    )


def fit(daily_metrics: DataFrame, ridge: float = 0.001) -> DataFrame:
    """Fit the model, returning one row with the `mean` and `covariance` of the log-scaled metrics.

    `ridge` is added to each variance to keep the covariance matrix invertible.
    """

    def covariance_row(metric: str) -> list:
        return [
            F.covar_pop(F.log1p(metric), F.log1p(m)) + ridge * (m == metric)
            for m in BASELINE_METRICS
        ]

    return daily_metrics.agg(
        F.count("*").alias("training_days"),
        F.array(*(F.avg(F.log1p(name)) for name in BASELINE_METRICS)).alias("mean"),
        F.array(*(F.array(*covariance_row(name)) for name in BASELINE_METRICS)).alias(
            "covariance"
        ),
    )


def score(
    daily_metrics: DataFrame, model: DataFrame, anomaly_threshold: float = 20.0
) -> DataFrame:
    """Add each host-day's squared Mahalanobis distance as `score`; null without training data."""
    params = model.first()
    squared_distance = F.lit(None).cast("double")
    if params.training_days:
        # With covariance = L L^T, the squared distance is the squared norm of L^-1 (x - mean).
        whitening = np.linalg.inv(
            np.linalg.cholesky(np.array(params.covariance))
        ).tolist()
        centered = [
            F.log1p(name) - mean for name, mean in zip(BASELINE_METRICS, params.mean)
        ]
        squared_distance = sum(
            sum(x * w for x, w in zip(centered, row)) ** 2 for row in whitening
        )
    return daily_metrics.withColumn("score", squared_distance).withColumn(
        "is_anomaly", F.coalesce(F.col("score") > anomaly_threshold, F.lit(False))
    )
