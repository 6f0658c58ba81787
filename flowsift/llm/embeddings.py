"""Cluster near-duplicate embeddings using a product-quantised index and exact cosine similarity.

Identical vectors are deduplicated first. Each vector is indexed in its nearest inverted list and
probes the few nearest lists. A task processes one tile, which pairs a block of a list with a block
of its queries: distance table lookups prune candidate pairs, and double-precision cosine similarity
verifies the rest. Tasks return link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.frames import Columns, with_arrow_columns
from flowsift.llm.links import find_components, min_reachable_nodes
from flowsift.llm.quantization import SUBSPACE_WIDTH, Quantizer
from flowsift.sources.scratch import materialize

_QUERIES_PER_STEP = 256
_ROUNDING_TOLERANCE = 1e-4


def _pad_and_scale(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as a float64 matrix zero-padded to `width` columns, and its row norms.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    or underflow when squaring.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class _VectorIndex:
    """Executor-side operations for encoding vectors and searching a tile."""

    quantizer: Quantizer
    width: int
    threshold: float

    def encode(self, vectors: pa.Array) -> Columns:
        lists, codes, error = self.quantizer.encode(
            np.divide(*_pad_and_scale(vectors, self.width))
        )
        return {
            "lists": lists.tolist(),
            "codes": list(codes.view(np.int8)),
            "error": error,
        }

    def search(self, tile: pa.Table) -> pa.Table:
        """Return (`id`, `n_links`, `low`) for each row with links in this tile.

        `low` is the minimum id in the row's connected component within the tile.
        """
        tile = tile.sort_by("id")
        ids, copies, error = (
            tile[name].to_numpy() for name in ("id", "copies", "error")
        )
        vectors, norms = _pad_and_scale(tile["vector"], self.width)
        lengths = pc.list_value_length(tile["vector"]).to_numpy()
        lists = _to_matrix(tile["lists"])
        indexed, queries = (
            np.flatnonzero(tile["stored"].to_numpy() == v) for v in (True, False)
        )
        codes = _to_matrix(tile["codes"])[indexed].view(np.uint8)
        # The triangle inequality bounds the distance from a query to any true match's quantised form.
        max_sq_dist = (
            np.square((2 - 2 * self.threshold) ** 0.5 + error[indexed, None])
            + _ROUNDING_TOLERANCE
        )
        n_links = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))

        for start in range(0, len(queries) if len(indexed) else 0, _QUERIES_PER_STEP):
            query_batch = queries[start : start + _QUERIES_PER_STEP]
            unit_vectors = vectors[query_batch] / norms[query_batch]
            is_candidate = (
                self.quantizer.squared_distances(
                    lists[indexed[0], 0], codes, unit_vectors
                )
                <= max_sq_dist
            )
            is_candidate &= ids[indexed, None] != ids[query_batch]
            x_mask = is_candidate.any(axis=1)
            q_mask = is_candidate.any(axis=0)
            x = indexed[x_mask]
            q = query_batch[q_mask]
            is_linked = is_candidate[np.ix_(x_mask, q_mask)]
            is_linked &= (
                vectors[x] @ vectors[q].T / (norms[x] * norms[q].T) >= self.threshold
            )
            is_linked &= lengths[x, None] == lengths[q]
            # If two vectors find each other, count the pair once, for the query with the smaller id.
            is_mutual = (lists[x, :, None] == lists[q, 0]).any(axis=1)
            is_linked &= ~is_mutual | (ids[x, None] > ids[q])
            n_links[x] += is_linked @ copies[q]
            n_links[q] += copies[x] @ is_linked
            left, right = np.nonzero(is_linked)
            root = min_reachable_nodes(len(ids), root[x[left]], root[q[right]])[root]
        return pa.table({"id": ids, "n_links": n_links, "low": ids[root]}).filter(
            n_links > 0
        )


def _build_tiles(encoded_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate vectors into one tile per (indexed block, query block) pair of each list."""
    probes_df = encoded_df.withColumn("list", F.explode("lists"))
    is_nearest_list = F.col("list") == F.col("lists")[0]
    block_counts = materialize(
        probes_df.groupBy("list").agg(
            F.ceil(F.count_if(is_nearest_list) / block_size).alias("n_stored"),
            F.ceil(F.count("*") / block_size).alias("n_asking"),
        )
    )

    def hash_to_block(n_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("id"), n_blocks_col)

    def assign_tile(is_indexed: bool, row: Column, column: Column) -> Column:
        return F.struct(
            F.lit(is_indexed).alias("stored"),
            F.array("list", row, column).alias("tile"),
        )

    query_tiles = F.transform(
        F.expr("sequence(0, n_stored - 1)"),
        lambda row: assign_tile(False, row, hash_to_block("n_asking")),
    )
    index_tiles = F.transform(
        F.expr("sequence(0, n_asking - 1)"),
        lambda column: assign_tile(True, hash_to_block("n_stored"), column),
    )
    tiles = F.when(is_nearest_list, F.concat(query_tiles, index_tiles)).otherwise(
        query_tiles
    )
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    joined_df = probes_df.join(F.broadcast(block_counts.filter("n_stored > 0")), "list")
    return joined_df.select(*encoded_df.columns, F.inline(tiles))


def _fit_index(
    distinct_df: DataFrame, threshold: float, recall: float, sample_size: int
) -> _VectorIndex | None:
    n_vectors, max_dim = distinct_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors:
        return None
    sampled_df = distinct_df.filter(
        F.pmod(F.xxhash64("vector"), F.lit(n_vectors)) < sample_size
    )
    sample = (
        sampled_df.orderBy(F.xxhash64("vector")).limit(sample_size).toArrow()["vector"]
    )
    width = -(-max_dim // SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    n_lists = min(isqrt(n_vectors), len(sample) // 8 + 1)
    quantizer = Quantizer.fit(
        np.divide(*_pad_and_scale(sample, width)), n_lists, threshold, recall
    )
    return _VectorIndex(quantizer, width, threshold)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.99,
    sample_size: int = 32_768,
    block_size: int = 2048,
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, `n_links`, `component_id` and `kept`.

    Two vectors are linked if their cosine similarity is at least `threshold`. `n_links` counts a
    vector's direct links, `component_id` is the minimum integer id in its connected component, and
    `kept` is true if that is its own id. There are no false positives, and a link is missed only if
    neither vector probes the other's list. The index is fitted on at most `sample_size` vectors,
    with enough probes to reach `recall` for pairs exactly at the threshold and higher recall for
    closer pairs. Every vector is indexed and searched.

    Vectors that are null, empty, all zero, or contain a null or non-finite value have no links.
    Vectors of different lengths are never linked. A row with a null id has no links or component,
    and is kept. Duplicate rows are linked like any identical vectors. Empty input gives empty
    output. Other columns are ignored.
    """
    df = embeddings.select(F.col(id_col).cast("long"), vector_col).toDF("id", "vector")
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    is_nonzero = F.exists("vector", lambda x: x != 0)
    is_valid = (F.col("id").isNotNull() & is_finite & is_nonzero).eqNullSafe(True)
    by_vector = df.filter(is_valid).groupBy("vector")
    distinct_df = materialize(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    result = df.filter(~is_valid).selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )

    if index := _fit_index(distinct_df, threshold, recall, sample_size):
        schema = "lists array<int>, codes array<byte>, error float"
        encoded_df = materialize(
            with_arrow_columns(distinct_df, [F.col("vector")], index.encode, schema)
        )
        matches_df = materialize(
            _build_tiles(encoded_df, block_size)
            .groupBy("tile")
            .applyInArrow(
                lambda tile: index.search(tile), "id long, n_links long, low long"
            )
        )
        edges = matches_df.filter("low < id").selectExpr("id AS high", "low").distinct()
        clusters_df = (
            distinct_df.join(
                matches_df.groupBy("id").agg(F.sum("n_links").alias("others")),
                "id",
                "left",
            )
            .join(find_components(materialize(edges)), "id", "left")
            .selectExpr(
                "vector",
                "coalesce(others, 0) + copies - 1 AS n_links",
                "coalesce(component_id, id) AS component_id",
            )
        )
        result = result.unionByName(
            df.filter(is_valid).join(clusters_df, "vector").drop("vector")
        )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    return result.select(
        F.col("id").alias(id_col), "n_links", "component_id", is_canonical.alias("kept")
    )
