"""Classifier training data: fold assignment and bounded sampling of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.frames import text_of
from flowsift.sources.scratch import materialize


def in_fold(fold: int, n_folds: int, id_col: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id string, modulo `n_folds`, equals `fold`. Never null."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_docs: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return distinct (`text`, `label`) rows for the `max_docs` labelled ids with the lowest hashes.

    Labels other than 0 and 1 are ignored, as are ids that are null, have conflicting labels or
    have no matching document.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    sampled_labels = materialize(
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_docs)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id").select("text", "label").distinct()
    )
