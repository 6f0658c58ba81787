"""Cluster internal hosts with similar network behavior into peer groups using k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.addresses import is_private
from flowsift.functions.numbers import positive_sum
from flowsift.functions.services import DNS_PORTS, WEB_PORTS, has_dst_port
from flowsift.models.training import repartition_deterministically
from flowsift.sources.scratch import cached


def build_host_profiles(flows: DataFrame) -> DataFrame:
    """Aggregate traffic volume, distinct peers, and DNS and web flow shares by internal source."""
    return (
        flows.filter(is_private("src_ip"))
        .groupBy("src_ip")
        .agg(
            F.count("*").alias("flow_count"),
            positive_sum("in_bytes").alias("total_bytes"),
            F.count_distinct("dst_ip").alias("peers"),
            (F.count_if(has_dst_port(DNS_PORTS)) / F.count("*")).alias("dns_share"),
            (F.count_if(has_dst_port(WEB_PORTS)) / F.count("*")).alias("web_share"),
        )
    )


def fit(
    profiles: DataFrame, num_clusters: int = 6, seed: int = 0
) -> PipelineModel | None:
    """Fit the feature scaler and k-means model.

    Return None if there are fewer than two distinct feature vectors to cluster.
    """
    row_count, has_variation = profiles.agg(
        F.count("*"), F.min(_feature_array()) != F.max(_feature_array())
    ).first()
    if not has_variation:
        return None
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True, withStd=True
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    )
    with cached(
        repartition_deterministically(
            _with_feature_vector(profiles), ["src_ip"], row_count
        )
    ) as train_df:
        return Pipeline(stages=[scaler, k_means]).fit(train_df)


def assign_clusters(profiles: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the nearest `cluster` to each profile, including hosts not seen during training."""
    if model is None:
        return profiles.withColumn("cluster", F.lit(0))
    return model.transform(_with_feature_vector(profiles)).select(
        *profiles.columns, "cluster"
    )


def _feature_array() -> Column:
    log_counts = map(F.log1p, ("flow_count", "total_bytes", "peers"))
    return F.array(*log_counts, F.col("dns_share"), F.col("web_share"))


def _with_feature_vector(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("measures", array_to_vector(_feature_array()))
