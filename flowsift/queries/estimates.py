"""Approximate and machine learning queries: sketches, samples and fitted models."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from flowsift.operators import sketches
from flowsift.plans import studies
from flowsift.queries.snapshot import now, output_warehouse, read_flows
from flowsift.sources.tables import read_table


def approx_distinct_hosts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct sources, destinations and pairs, daily and overall, from saved sketches."""
    return studies.sketch_hosts(
        output_warehouse(spark, output_dir), read_flows(spark, data_dir)
    )


def approx_flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate flow size quantiles for each well-known port."""
    return sketches.approx_flow_size_quantiles(read_flows(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IP pairs that account for at least 0.1% of all flows."""
    return sketches.find_heavy_hitter_pairs(read_flows(spark, data_dir))


APPROX_HEAVY_PAIRS_SQL = """
    SELECT src_ip, dst_ip, count(*) AS estimated_flows,
        (sum(count(*)) OVER ())::BIGINT AS total_flows
    FROM netflow_v9 WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
    GROUP BY src_ip, dst_ip QUALIFY 1000 * estimated_flows >= total_flows
"""


def sampled_traffic_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Write a random sample of flows and compare estimated with actual traffic per router."""
    warehouse = output_warehouse(spark, output_dir)
    return studies.sample_traffic(warehouse, read_flows(spark, data_dir), one_in, seed)


def train_risk_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime | None = None,
) -> DataFrame:
    """Train on labels before `test_from` (default: four days ago); classify every conversation."""
    test_from = test_from or now() - timedelta(days=4)
    warehouse = output_warehouse(spark, output_dir)
    flows = read_flows(spark, data_dir)
    labels = read_table(spark, data_dir, "conversation_labels")
    return studies.train_risk_classifier(warehouse, flows, labels, test_from)[
        "predictions"
    ]


def host_behaviour_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster internal hosts into six peer groups and return each host's profile and group."""
    return studies.cluster_hosts(
        output_warehouse(spark, output_dir), read_flows(spark, data_dir)
    )


def host_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored_day: date | None = None,
) -> DataFrame:
    """Score each host's days from `first_scored_day` (default: a week ago) against earlier days."""
    first_scored_day = first_scored_day or now().date() - timedelta(days=7)
    warehouse = output_warehouse(spark, output_dir)
    return studies.score_host_days(
        warehouse, read_flows(spark, data_dir), first_scored_day
    )
