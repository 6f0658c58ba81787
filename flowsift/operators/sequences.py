"""Order-dependent calculations over groups that may be too large for one task.

A window partitioned by a key sends all rows for that key to one task. To handle skew, these
functions split each key into blocks and exchange only a row or two per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.numbers import floor_div
from flowsift.sources.scratch import materialize

# Number of consecutive integer values per block.
_BLOCK_WIDTH = 4096


def move_key_first(leading_key: str, keys: Sequence[str]) -> list[str]:
    """Return `keys` with `leading_key` moved to the front.

    Spark sorts on the first eight bytes of the first key and compares whole rows only on a tie, so
    a high-cardinality numeric key sorts faster than IP addresses, which share common prefixes.
    """
    return [leading_key, *(key for key in keys if key != leading_key)]


def with_adjacent_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous` and `next` structs with the lag and lead of `value_cols` within each key.

    Blocks are range partitions, so they stay balanced on skewed data. Adjacent rows are resolved
    within each block first, then across blocks using each block's first and last rows.
    """
    value = F.struct(*value_cols)
    prev_row = F.col("previous")
    next_row = F.col("next")
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_cols)
    # Boundary rows share one window partition per key; interior rows stay partitioned by block.
    is_interior = prev_row.isNotNull() & next_row.isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("block"))
    ).orderBy("block", prev_row.isNotNull())
    return (
        rows.repartitionByRange(*keys, *order_cols)
        .withColumn("block", F.spark_partition_id())
        .withColumns(
            {
                "previous": F.lag(value).over(block_window),
                "next": F.lead(value).over(block_window),
            }
        )
        .withColumns(
            {
                "previous": F.coalesce(prev_row, F.lag(value).over(boundary_window)),
                "next": F.coalesce(next_row, F.lead(value).over(boundary_window)),
            }
        )
        .drop("block")
    )


def running_totals(
    rows: DataFrame, order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Replace `sum_cols` with their cumulative sums, ordered by the unique integer `order_col`."""
    blocks = materialize(rows).withColumn(
        "block", floor_div(F.col(order_col), _BLOCK_WIDTH)
    )
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = blocks.groupBy("block").agg(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"{name}_before")
            for name in sum_cols
        )
    )
    window = Window.partitionBy("block").orderBy(order_col)
    totals = {
        name: F.zeroifnull(f"{name}_before") + F.sum(name).over(window)
        for name in sum_cols
    }
    return blocks.join(block_offsets, "block").withColumns(totals).select(*rows.columns)


def nearest_rank(count: Column, percentile: int) -> Column:
    """Return the 1-based rank of a percentile among `count` values in ascending order."""
    return floor_div(count * percentile + 99, 100)


def exact_percentiles(
    rows: DataFrame, key: str, value: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column per key.

    Pass each percentile as `output_name=percentile`. To avoid sorting the input, a coarse histogram
    locates the block containing each percentile, and a second scan counts individual values in
    those blocks only.
    """
    values = rows.filter(F.col(value).isNotNull()).select(
        key, value, floor_div(F.col(value), _BLOCK_WIDTH).alias("block")
    )
    key_window = Window.partitionBy(key)
    # Rank of each percentile relative to the start of a block.
    relative_ranks = (
        F.struct(
            F.lit(name), nearest_rank(F.col("overall"), percentile) - F.col("before")
        )
        for name, percentile in percentiles.items()
    )
    target_blocks = materialize(
        values.groupBy(key, "block")
        .count()
        .withColumn("overall", F.sum("count").over(key_window))
        .withColumn(
            "before", F.sum("count").over(key_window.orderBy("block")) - F.col("count")
        )
        .select("*", F.inline(F.array(*relative_ranks)).alias("name", "place"))
        .filter(F.col("place").between(1, F.col("count")))
        .select(
            F.col(key).alias("target_key"),
            F.col("block").alias("target"),
            "name",
            "place",
        )
    )
    join_cond = F.col(key).eqNullSafe(F.col("target_key")) & (
        F.col("block") == F.col("target")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(key, "name").orderBy(value)
    )
    return (
        values.join(target_blocks, join_cond)
        .groupBy(key, "name", "place", value)
        .count()
        .withColumn("reached", cumulative_count >= F.col("place"))
        .filter("reached")
        .groupBy(key)
        .agg(
            *(
                F.min(F.when(F.col("name") == name, F.col(value))).alias(name)
                for name in percentiles
            )
        )
    )


def assign_run_ids(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Sessionize intervals per key, adding a `run` ID.

    A new run begins when an interval's `start` is more than `max_gap` after every preceding `end`.
    Callers first merge all rows that start in the same time bucket of width `max_gap`, since these
    always belong to the same run. Even a hot key then has at most one interval per bucket.
    Intervals with null timestamps form a separate run.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.try_subtract("start", "reach")
    is_new_run = F.when(
        (F.col("start") <= F.col("reach")) | (gap <= max_gap), 0
    ).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return intervals.withColumn("reach", max_prev_end).withColumn(
        "run", F.sum(is_new_run).over(running_window)
    )
