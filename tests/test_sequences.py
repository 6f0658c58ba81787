"""Test the blockwise operators with a hot key that is forced to span many blocks."""

import math
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from flowsift.operators import dedupe, sequences
from flowsift.queries import devices
from flowsift.queries.catalog import get_reference_sql
from flowsift.queries.snapshot import read_flows
from tests.builders import time_at, make_flow, collect_sorted_tuples
from tests.comparison import assert_matches_sql


@pytest.fixture
def many_blocks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def positions():
    rng = Random(3)
    row_counts = {None: 40, "hot": 600, "lone": 1}
    return {
        key: sorted(rng.sample(range(-500_000, 500_000), n))
        for key, n in row_counts.items()
    }


def make_sequence_df(spark, positions):
    rows = [
        {"key": key, "at": position}
        for key, values in positions.items()
        for position in values
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)


def test_adjacent_rows_are_found_across_blocks(spark, positions, many_blocks):
    result_df = sequences.with_adjacent_rows(
        make_sequence_df(spark, positions), ["key"], ["at"], ["at"]
    )
    assert collect_sorted_tuples(
        result_df.selectExpr("key", "at", "previous.at AS before", "next.at AS after")
    ) == [
        (key, *row)
        for key, values in positions.items()
        for row in zip(values, [None, *values], [*values[1:], None])
    ]


def test_running_totals_carry_across_blocks(spark, positions):
    values = positions["hot"]
    df = make_sequence_df(spark, {"hot": values}).selectExpr("at", "at AS amount")
    assert collect_sorted_tuples(
        sequences.running_totals(df, "at", ["amount"])
    ) == list(zip(values, accumulate(values)))


def test_percentiles_are_exact(spark, positions):
    with_duplicates = {
        key: sorted(values + values[:7] * 3) for key, values in positions.items()
    }
    result_df = sequences.exact_percentiles(
        make_sequence_df(spark, with_duplicates), "key", "at", mid=50, high=99
    )
    assert collect_sorted_tuples(result_df) == [
        (
            key,
            *(
                values[math.ceil(len(values) * percent / 100) - 1]
                for percent in (50, 99)
            ),
        )
        for key, values in with_duplicates.items()
    ]


@pytest.mark.parametrize("query", [devices.export_loss, devices.link_outages])
def test_device_histories_are_independent_of_block_boundaries(
    spark, odd_dir, many_blocks, query
):
    assert_matches_sql(query(spark, odd_dir), get_reference_sql(query), odd_dir)


def test_deduplication_is_idempotent(spark, odd_dir):
    deduped_df = dedupe.dedupe_flows(read_flows(spark, odd_dir)).drop("copies")
    assert collect_sorted_tuples(
        dedupe.dedupe_flows(deduped_df).drop("copies")
    ) == collect_sorted_tuples(deduped_df)


def test_resent_flows_are_deduplicated_until_gap_exceeds_threshold(make):
    timestamps = [
        time_at(),
        time_at(minutes=5),
        time_at(minutes=10),
        time_at(minutes=15, microseconds=1),
        None,
        None,
    ]
    deduped_df = dedupe.drop_resent_flows(
        make.flows(make_flow(ingestion_time=ts) for ts in timestamps)
    )
    assert collect_sorted_tuples(deduped_df, "ingestion_time", "copies") == [
        (None, 2),
        (time_at(), 3),
        (timestamps[3], 1),
    ]


def test_resent_flows_are_deduplicated_across_day_partitions(make, warehouse):
    table = warehouse.table("netflow_v9")
    table.append(
        make.flows(
            make_flow(ingestion_time=time_at(minutes=minute)) for minute in (-1, 1)
        )
    )
    assert collect_sorted_tuples(dedupe.drop_resent_flows(table.read()), "copies") == [
        (2,)
    ]


def test_long_running_flow_extends_session(make):
    max_long = 2**63 - 1
    spans = [
        (0, 100_000),
        (20_000, 21_000),
        (115_000, 115_000),
        (130_001, 130_001),
        (-max_long, -max_long),
    ]
    flows = make.flows(
        make_flow(flow_start_ms=start, flow_end_ms=end) for start, end in spans * 2
    )
    assert collect_sorted_tuples(
        dedupe.sessionize_flows(flows), "start_ms", "end_ms", "records"
    ) == [
        (-max_long, -max_long, 1),
        (0, 115_000, 3),
        (130_001, 130_001, 1),
    ]
