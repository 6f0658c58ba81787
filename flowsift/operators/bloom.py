"""A Bloom filter that prunes unmatched rows before the shuffle of an exact join or count.

It has no false negatives. Its size is bounded, so it is safe to broadcast; beyond a few million
build-side values, only the false positive rate increases.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = "_candidate"

_WORDS = 1 << 19


def mark_candidates(rows: DataFrame, build_df: DataFrame, digest: Column) -> DataFrame:
    """Add `CANDIDATE`, which is false only if no row of `build_df` has the same 64-bit `digest`."""
    word_index = F.pmod(digest, F.lit(_WORDS))
    bit_positions = (
        F.shiftright(digest, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    all_bits_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return (
        rows.join(F.broadcast(bloom_filter), all_bits_set, "left")
        .withColumn(CANDIDATE, F.col("_word").isNotNull())
        .drop("_word", "_bits")
    )


def filter_candidates(
    rows: DataFrame, build_df: DataFrame, digest: Column
) -> DataFrame:
    """Return all rows whose 64-bit `digest` occurs in `build_df`, plus possible false positives."""
    return mark_candidates(rows, build_df, digest).filter(CANDIDATE).drop(CANDIDATE)
