"""Graph algorithms on the internal network: connected components, reachability and PageRank.

Each algorithm runs to convergence with no iteration limit. State is checkpointed to shared storage
between iterations, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.addresses import is_private, is_public
from flowsift.functions.services import is_service_port
from flowsift.operators.hunting import admin_flows, internal_flows
from flowsift.sources.scratch import cached, iterate, materialize
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

_BEFORE_ALL_TIME = -(2**63)
_RANK_STEPS_PER_PASS = 8
_LINKS_PER_SHARE = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node (`high`) to the minimum node of its connected component (`low`).

    `links` must contain distinct (`high`, `low`) edges. The minimum nodes themselves are omitted.
    Implements the alternating star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in the path length, and the
    edge count never increases.
    """

    def with_min_neighbour(edges: DataFrame) -> DataFrame:
        min_neighbours = edges.groupBy("node").agg(
            F.least("node", F.min("other")).alias("least")
        )
        # Spark only splits skewed partitions if both sides are shuffled for the join itself.
        return edges.join(min_neighbours.hint("rebalance"), "node")

    def apply_star_steps(links: DataFrame) -> DataFrame:
        node = F.col("node")
        neighbour = F.col("other")
        min_node = F.col("least")
        large_star = (
            with_min_neighbour(_symmetrize_edges(links))
            .filter(neighbour > node)
            .select(neighbour.alias("node"), min_node.alias("other"))
        )
        leaf = F.when(neighbour == min_node, node).otherwise(neighbour)
        return (
            with_min_neighbour(large_star)
            .select(leaf.alias("high"), min_node.alias("low"))
            .distinct()
        )

    def is_star_forest(links: DataFrame) -> bool:
        is_inner = (F.count("*") > 1) & F.bool_or(F.col("other") < F.col("node"))
        return (
            _symmetrize_edges(links)
            .groupBy("node")
            .agg(is_inner.alias("inner"))
            .filter("inner")
            .isEmpty()
        )

    return iterate(links, apply_star_steps, is_star_forest)


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, high, low, low, high) AS (node, other)")


@contextmanager
def laid_out(
    links: DataFrame, degrees: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache materialized `links`; yield a function that joins hosts to their edges.

    Edges are partitioned once by `src_ip` and a salt, so each join shuffles only the hosts. Both
    the hosts and `degrees` must have `ip` and `degree` (outgoing edge count) columns. To limit
    skew, a high-degree host's edges are salted into buckets of bounded size, and the host row is
    replicated for each bucket.
    """
    join_keys = ["src_ip", "share"]
    num_salts = F.floor(F.col("degree") / _LINKS_PER_SHARE) + 1
    skewed_hosts = materialize(
        degrees.filter(num_salts > 1).selectExpr("ip AS src_ip", "degree")
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64(*links.columns), num_salts)).alias("share")
    salted = links.join(skewed_hosts, "src_ip", "left").select(*links.columns, salt)

    def join_links(hosts: DataFrame) -> DataFrame:
        replicated = hosts.withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return replicated.withColumnRenamed("ip", "src_ip").join(
            cached_links, join_keys
        )

    with cached(
        salted.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as cached_links:
        # Populate the cache first, or the planner will not use the cached table's partitioning.
        cached_links.count()
        yield join_links


def admin_access_groups(flows: DataFrame) -> DataFrame:
    """Return connected components of the remote administration graph, keyed by minimum address."""
    endpoints = ("src_ip", "dst_ip")
    links = materialize(
        admin_flows(flows)
        .select(F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low"))
        .distinct()
    )
    components = connected_components(links).toDF("ip", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        _symmetrize_edges(links)
        .groupBy(F.col("node").alias("ip"))
        .agg(F.count("*").alias("neighbours"))
        .join(components, "ip", "left")
        .withColumn("group_id", F.coalesce("group_id", "ip"))
        .join(group_sizes.hint("rebalance"), "group_id")
        .select("ip", "group_id", "group_size", "neighbours")
    )


def compromise_reach(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return exfiltration suspects and the earliest time each other host is reachable from them.

    Paths follow remote administration flows with strictly increasing timestamps. Each iteration
    expands only the hosts whose earliest arrival time improved in the previous iteration.
    """
    suspects = materialize(
        flows.filter(is_private("src_ip") & is_public("dst_ip"))
        .groupBy(F.col("src_ip").alias("ip"), "dst_ip")
        .agg(F.sum("in_bytes").alias("sent"))
        .filter(F.col("sent") > thresholds.exfiltration_bytes)
        .select(
            "ip",
            F.lit(_BEFORE_ALL_TIME).alias("reached"),
            F.lit(True).alias("improved"),
        )
        .distinct()
    )
    links = materialize(
        admin_flows(flows)
        .filter(F.col("ingestion_time").isNotNull())
        .select("src_ip", "dst_ip", F.unix_micros("ingestion_time").alias("at"))
        .distinct()
    )
    links_by_source = links.groupBy(F.col("src_ip").alias("ip"))
    degrees = materialize(links_by_source.agg(F.count("*").alias("degree")))

    def expand_frontier(hosts: DataFrame) -> DataFrame:
        outgoing = join_links(hosts.filter("improved").join(degrees, "ip")).filter(
            "`at` > reached"
        )
        arrivals = outgoing.selectExpr("dst_ip AS ip", "at")
        earliest_arrival = F.least(F.min("reached"), F.min("at"))
        return (
            hosts.unionByName(arrivals, allowMissingColumns=True)
            .groupBy("ip")
            .agg(
                earliest_arrival.alias("reached"),
                (~earliest_arrival.eqNullSafe(F.min("reached"))).alias("improved"),
            )
        )

    with laid_out(links, degrees) as join_links:
        hosts = iterate(
            suspects, expand_frontier, lambda hosts: hosts.filter("improved").isEmpty()
        )
    is_suspect = F.col("reached") == _BEFORE_ALL_TIME
    return hosts.select(
        "ip",
        is_suspect.alias("is_suspect"),
        F.when(~is_suspect, F.timestamp_micros("reached")).alias("reached_at"),
    )


def host_dependency_rank(
    flows: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank of each internal host in the service call graph.

    Dangling nodes (hosts with no outgoing calls) distribute their rank uniformly, which only scales
    the result, so it suffices to solve `weight = 1 + damping * inflow(weight)` and normalize once.
    Each step adds a `gain` to the weights. If the maximum gain is g, every weight has a relative
    error of at most g, which guarantees that each score is within the relative `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    service_calls = internal_flows(flows.filter(is_service_port("dst_port")))
    links = materialize(service_calls.select("src_ip", "dst_ip").distinct())
    hosts = materialize(
        links.selectExpr("stack(2, dst_ip, true, src_ip, false) AS (ip, called)")
        .groupBy("ip")
        .agg(
            F.count_if("called").alias("callers"),
            F.count_if(~F.col("called")).alias("callees"),
        )
    )
    initial_ranks = hosts.selectExpr("*", "1D AS weight", "1D AS gain")
    base = hosts.selectExpr("*", "1D AS weight", "0D AS gain")
    contribution_exprs = [
        f"{damping}D * {name} / callees AS {name}" for name in ("weight", "gain")
    ]
    sum_exprs = [F.sum(name).alias(name) for name in initial_ranks.columns[1:]]

    def with_degree(df: DataFrame) -> DataFrame:
        return df.withColumn("degree", F.col("callees"))

    def propagate(ranks: DataFrame) -> DataFrame:
        for _ in range(_RANK_STEPS_PER_PASS):
            inflow = join_links(with_degree(ranks)).selectExpr(
                "dst_ip AS ip", *contribution_exprs
            )
            ranks = (
                base.unionByName(inflow, allowMissingColumns=True)
                .groupBy("ip")
                .agg(*sum_exprs)
            )
        return ranks

    unconverged = F.col("gain") > tolerance / (1 + tolerance)
    with laid_out(links, with_degree(hosts)) as join_links:
        ranks = iterate(
            initial_ranks, propagate, lambda ranks: ranks.filter(unconverged).isEmpty()
        )
    score = F.col("weight") / ranks.agg(F.sum("weight")).scalar()
    return ranks.select("ip", "callers", "callees", score.alias("score"))
