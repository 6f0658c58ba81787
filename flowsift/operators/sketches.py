"""Sketch- and sample-based aggregations with known error bounds that avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import times

# 2^14 registers: a sketch stays near 16 KB, and its standard error is 0.8%.
_SKETCH_BITS = 14
_SKETCH_COLUMNS = {
    "unique_src_ips": ["src_ip"],
    "unique_dst_ips": ["dst_ip"],
    "unique_pairs": ["src_ip", "dst_ip"],
}
_PAIR_BUCKETS = 16_384
_LAST_WELL_KNOWN_PORT = 1023


def build_hourly_host_sketches(flows: DataFrame) -> DataFrame:
    """Return one bounded-size row per hour with the flow count and HyperLogLog host sketches."""

    def build_sketch(columns: list[str]) -> Column:
        # Values are hashed first because the sketch would skip an empty string.
        all_non_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS
        )

    return (
        flows.filter(F.col("ingestion_time").isNotNull())
        .groupBy(times.truncate("ingestion_time", times.HOUR).alias("hour"))
        .agg(
            F.count("*").alias("flow_count"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in _SKETCH_COLUMNS.items()
            ),
        )
    )


def approx_distinct_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sources, destinations and pairs by merging hourly sketches.

    Returns one row per day, plus an 'all' row for the whole period.
    """
    periods = F.array(times.utc_day("hour").cast("string"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def approx_flow_size_quantiles(
    flows: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate flow size quantiles per well-known port, within a relative `rank_error`."""
    port = F.col("dst_port")
    well_known_port = F.when(port.between(0, _LAST_WELL_KNOWN_PORT), port)
    percentiles = (50, 95, 99)
    # Request a quarter of the allowed error to leave headroom for merging per-task summaries.
    quantiles = F.percentile_approx(
        "in_bytes", [p / 100 for p in percentiles], round(4 / rank_error)
    )
    return (
        flows.filter(F.col("in_bytes").isNotNull())
        .groupBy(well_known_port.alias("service"))
        .agg(
            F.count("*").alias("flow_count"),
            F.min("in_bytes").alias("min_bytes"),
            *(quantiles[i].alias(f"p{p}_bytes") for i, p in enumerate(percentiles)),
            F.max("in_bytes").alias("max_bytes"),
        )
        .withColumn(
            "service", F.coalesce(F.col("service").cast("string"), F.lit("other"))
        )
    )


def find_heavy_hitter_pairs(flows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find IP pairs that account for at least `min_share` of flows with both addresses non-null.

    The first scan counts flows in a fixed number of hash buckets. A heavy hitter can only be in a
    bucket that also meets the threshold, of which there are at most 1 / `min_share`. The second
    scan counts only the pairs in those buckets, so few pairs are shuffled and counts are exact.
    """
    pair_cols = ("src_ip", "dst_ip")
    bucketed_pairs = flows.filter("src_ip IS NOT NULL AND dst_ip IS NOT NULL").select(
        *pair_cols, F.pmod(F.xxhash64(*pair_cols), F.lit(_PAIR_BUCKETS)).alias("bucket")
    )
    min_flows = F.col("total_flows") * F.lit(min_share).cast("decimal(12,10)")
    heavy_buckets = (
        bucketed_pairs.groupBy("bucket")
        .count()
        .withColumn("total_flows", F.sum("count").over(Window.partitionBy()))
        .filter(F.col("count") >= min_flows)
    )
    return (
        bucketed_pairs.join(F.broadcast(heavy_buckets), "bucket")
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("estimated_flows"),
            F.max("total_flows").alias("total_flows"),
        )
        .filter(F.col("estimated_flows") >= min_flows)
    )


def sample_flows(flows: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample each row of a Parquet table with probability 1 / `one_in`.

    Sampling hashes the row's position in its file, so duplicate rows are sampled independently.
    Unlike `DataFrame.sample`, it selects the same rows regardless of input splits or cluster size.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    meta = flows.metadataColumn("_metadata")
    row_hash = F.xxhash64(
        F.lit(seed), meta["file_name"], meta["file_size"], meta["row_index"]
    )
    return flows.filter(F.pmod(row_hash, F.lit(one_in)) == 0)


def sampled_traffic_estimate(
    flows: DataFrame, sample: DataFrame, one_in: int = 100
) -> DataFrame:
    """Compare each router's actual traffic with the estimate from a 1-in-`one_in` sample."""

    def weighted_sum(value: Column, weight_col: str) -> Column:
        return F.sum(F.coalesce(value, F.lit(0)) * F.col(weight_col))

    def with_weights(
        df: DataFrame, actual_weight: int, estimated_weight: int
    ) -> DataFrame:
        weights = (f"{actual_weight}L AS actual", f"{estimated_weight}L AS estimated")
        return df.selectExpr("agent_host", "in_bytes", *weights)

    return (
        with_weights(flows, 1, 0)
        .unionByName(with_weights(sample, 0, one_in))
        .groupBy("agent_host")
        .agg(
            F.sum("actual").alias("flow_count"),
            weighted_sum(F.col("in_bytes"), "actual").alias("total_bytes"),
            F.sum("estimated").alias("estimated_flows"),
            weighted_sum(F.col("in_bytes"), "estimated").alias("estimated_bytes"),
        )
    )
