"""Compare sketch and sampling estimates with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowsift.operators import sketches
from flowsift.queries import estimates
from flowsift.queries.snapshot import read_flows
from flowsift.schemas import FLOWS
from flowsift.sources.tables import align_to_schema
from tests.builders import (
    make_flow,
    read_snapshot_rows,
    collect_sorted_tuples,
    write_snapshot,
)


def test_approx_distinct_hosts_are_within_five_percent(spark, data_dir):
    pairs_by_period = defaultdict(list)
    for row in read_snapshot_rows(data_dir, "netflow_v9"):
        for period in (
            ("all", str(row["ingestion_time"].date())) if row["ingestion_time"] else ()
        ):
            pairs_by_period[period].append((row["src_ip"], row["dst_ip"]))

    actual = collect_sorted_tuples(estimates.approx_distinct_hosts(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, len(pairs_by_period[name])) for name in sorted(pairs_by_period)
    ]
    for period, _, *estimated in actual:
        sources, destinations = (
            set(ips) - {None} for ips in zip(*pairs_by_period[period])
        )
        pairs = {pair for pair in pairs_by_period[period] if None not in pair}
        exact = [len(sources), len(destinations), len(pairs)]
        assert estimated == pytest.approx(exact, rel=0.05)


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    hosts = spark.range(400_000).selectExpr(
        "id AS src_ip", "timestamp_seconds(0) AS ingestion_time"
    )
    hourly_sketches = sketches.build_hourly_host_sketches(align_to_schema(hosts, FLOWS))
    assert hourly_sketches.select(F.length("unique_src_ips")).first()[0] < 17_000
    total = (
        sketches.approx_distinct_hosts(hourly_sketches).filter("period = 'all'").first()
    )
    assert (total.unique_src_ips, total.unique_pairs) == (
        pytest.approx(400_000, rel=0.03),
        0,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sizes_by_service = defaultdict(list)
    for row in read_snapshot_rows(data_dir, "netflow_v9"):
        if row["in_bytes"] is not None:
            service = (
                str(row["dst_port"]) if row["dst_port"] in range(1024) else "other"
            )
            sizes_by_service[service].append(row["in_bytes"])

    actual = collect_sorted_tuples(
        sketches.approx_flow_size_quantiles(read_flows(spark, data_dir).repartition(5))
    )
    assert [row[0] for row in actual] == sorted(sizes_by_service)
    for service, n, min_bytes, *quantiles, max_bytes in actual:
        values = sorted(sizes_by_service[service])
        assert (n, min_bytes, max_bytes) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            acceptable_values = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - probability * n) <= n / 1000 + 1
            ]
            assert estimate in acceptable_values


def test_sample_estimates_are_within_six_standard_deviations(spark, data_dir):
    sizes_by_router = defaultdict(list)
    for row in read_snapshot_rows(data_dir, "netflow_v9"):
        sizes_by_router[row["agent_host"]].append(row["in_bytes"] or 0)

    actual = collect_sorted_tuples(estimates.sampled_traffic_estimate(spark, data_dir))
    assert {row[0] for row in actual} == set(sizes_by_router)
    for router, n, total_bytes, estimated_flows, estimated_bytes in actual:
        values = sizes_by_router[router]
        assert (n, total_bytes) == (len(values), sum(values))
        assert abs(estimated_flows - n) <= 60 * math.sqrt(n) + 200
        max_abs_bytes = max(map(abs, values))
        assert (
            abs(estimated_bytes - total_bytes)
            <= 60 * math.hypot(*values) + 200 * max_abs_bytes
        )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    flows = read_flows(
        spark, write_snapshot(tmp_path, netflow_v9=[make_flow()] * 10_000)
    )
    assert 850 < sketches.sample_flows(flows, one_in=10).count() < 1150


def test_sampling_is_deterministic_per_seed(spark, sample_dir):
    flows = read_flows(spark, sample_dir)
    sample, same_seed_sample, other_seed_sample = (
        collect_sorted_tuples(sketches.sample_flows(flows, seed=seed))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
