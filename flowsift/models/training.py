"""Shared data preparation for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_ROWS_PER_PARTITION = 250_000


def repartition_deterministically(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort rows deterministically by `key_cols`, which must form a unique key.

    Spark's estimators draw random numbers by partition and row position, so a seed reproduces the
    same model only if the partitioning and row order are also the same.
    """
    return df.repartition(
        2 + row_count // _ROWS_PER_PARTITION, *key_cols
    ).sortWithinPartitions(*key_cols)
