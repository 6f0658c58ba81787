"""Cluster similar pairs into connected components by merging per-task spanning forests."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.frames import broadcast_if_small
from flowsift.operators.graphs import connected_components
from flowsift.sources.scratch import materialize


def min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in `range(n_nodes)` to the smallest reachable via edges (`left`, `right`)."""
    parent = np.arange(n_nodes, dtype=np.int32)
    while len(left):
        np.minimum.at(
            parent, np.maximum(left, right), np.minimum(left, right).astype(np.int32)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent


def find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges (`high`, `low`) as (`id`, `component_id`) rows.

    `component_id` is the minimum id in the component. That node itself is omitted from the output.
    """
    return connected_components(edges).toDF("id", "component_id")


def assign_blocks(
    df: DataFrame, keys: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Salt skewed keys by adding `n_blocks` and `block` columns.

    Each key's rows are hashed by `id` into blocks with a target total `weight` of `capacity`.
    """
    n_blocks = F.ceil(F.sum(weight) / capacity).cast("int").alias("n_blocks")
    skewed_keys = materialize(df.groupBy(*keys).agg(n_blocks).filter("n_blocks > 1"))
    return (
        df.join(broadcast_if_small(skewed_keys), list(keys), "left")
        .fillna({"n_blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64(*keys, "id"), "n_blocks").cast("int"))
    )
