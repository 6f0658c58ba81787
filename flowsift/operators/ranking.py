"""Top-k selection with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_descending(
    rows: DataFrame, by: str, tiebreakers: Sequence[str] | None = None
) -> DataFrame:
    """Sort by `by` descending, then by `tiebreakers` (default: all other columns), nulls last."""
    if tiebreakers is None:
        tiebreakers = [name for name in rows.columns if name != by]
    return rows.orderBy(F.desc_nulls_last(by), *map(F.asc_nulls_last, tiebreakers))


def top_k(
    rows: DataFrame, k: int, by: str, tiebreakers: Sequence[str] | None = None
) -> DataFrame:
    """Return the first `k` rows of `sort_descending`.

    Each task keeps only its local top `k`, which avoids a global sort.
    """
    return sort_descending(rows, by, tiebreakers).limit(k)


def filter_top_k_candidates(rows: DataFrame, k: int, by: str) -> DataFrame:
    """Prefilter a wide table to a superset of its top `k` rows, including all ties.

    `by` must be an integer or timestamp column. Finding the k-th largest value reads only that
    column. Pushing the value down as a literal lower bound then lets the scan of the other columns
    skip nearly every row group.
    """
    values = rows.select(F.col(by).alias("value"))
    top_values = top_k(values, k, "value")
    n_values, min_value = top_values.agg(
        F.count("value"), F.min("value").cast("long")
    ).first()
    lower_bound = F.lit(min_value).cast(values.schema["value"].dataType)
    return rows.filter(F.col(by) >= lower_bound) if n_values == k else rows


def with_distinct_counts(
    top_groups: DataFrame, rows: DataFrame, key: str, **count_cols: str
) -> DataFrame:
    """Add exact distinct counts, given as `output_name="column"`, to the groups of a top-k report.

    A distinct count shuffles every key-value pair. Ranking on a cheap metric first and counting
    only the top groups replaces that shuffle with a second, column-pruned scan. `top_groups` must
    come from `top_k`, whose limit bounds the broadcast size.
    """
    projected = rows.select(F.col(key).alias("member_of"), *count_cols.values())
    matched = projected.join(
        F.broadcast(top_groups), F.col("member_of").eqNullSafe(F.col(key))
    )
    counts = [
        F.count_distinct(column).alias(name) for name, column in count_cols.items()
    ]
    return matched.groupBy(*top_groups.columns).agg(*counts)
