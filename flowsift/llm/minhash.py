"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard similarity.

1. Compute all signatures in one scan and deduplicate documents with identical shingle sets.
2. Use the minimum id in each LSH bucket as its leader. A leader's buckets form its neighbourhood.
3. Partition neighbourhoods into blocks of bounded size. Each task compares the full shingle sets in
   a block and returns a spanning forest, so n near-duplicates produce O(n) edges, not O(n^2).
4. In multi-block neighbourhoods, prune members that share too few shingles with all other
   components combined to reach the threshold. This avoids comparing documents that only share a
   passage.
5. Compare the remaining members outside the largest component with the rest, two blocks at a time.
   Every candidate pair that could change the result is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from flowsift.llm.frames import (
    Columns,
    with_arrow_columns,
    iter_chunk_slices,
    broadcast_if_small,
    text_of,
)
from flowsift.llm.links import find_components, assign_blocks, min_reachable_nodes
from flowsift.llm.words import (
    combine_hashes,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)
from flowsift.sources.scratch import materialize

_ROWS_PER_GATHER = 1024
_MAX_DOCS_PER_BLOCK = 1024
_RARE_SHINGLE_DOC_FREQ = 8
_DENSE_COLUMNS = 2048


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A non-blank text with fewer than `shingle_words` words produces a single shingle.
    """
    for chunk in iter_chunk_slices(texts):
        words = split_words(to_utf8_bytes(texts[chunk]))
        n_shingles = max(len(words.hashes) - shingle_words + 1, 0)
        shingles = combine_hashes(
            [words.hashes[k : k + n_shingles] for k in range(shingle_words)]
        )
        for start, end in pairwise(lengths_to_offsets(words.per_text).tolist()):
            if end - start >= shingle_words:
                ordered = np.sort(shingles[start : end - shingle_words + 1])
                yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
            else:
                yield (
                    combine_hashes(words.hashes[start:end, None])
                    if end > start
                    else shingles[:0]
                )


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash using two permutations (Li and Li, "C-MinHash", 2022).

    The first permutes the shingle universe. Signature value k is the minimum of the second
    permutation, circularly shifted by k, over the permuted set.
    """

    bands: int
    rows: int
    universe: int = 1 << 20
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, rows: int = 5, false_negative_rate: float = 1e-6
    ) -> CirculantMinHash:
        """Create a hasher with the fewest bands that meet `false_negative_rate` at `threshold`."""
        return cls(
            ceil(
                log(false_negative_rate)
                / log(max(1 - threshold**rows, false_negative_rate))
            ),
            rows,
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self.seed)
        n_hashes = self.bands * self.rows
        first, second = (
            rng.permutation(self.universe).astype(np.uint32) for _ in range(2)
        )
        # An element's shifts are a contiguous slice of the second permutation, so use a zero-copy view.
        return first, sliding_window_view(
            np.resize(second, self.universe + n_hashes - 1), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature (length `bands` * `rows`) of a set of shingle hashes."""
        permutation, shifts = self._permutations
        positions = permutation[shingles % self.universe]
        min_hashes = np.full(shifts.shape[1], self.universe, np.uint32)
        for start in range(0, len(positions), _ROWS_PER_GATHER):
            min_hashes = np.minimum(
                min_hashes,
                shifts[positions[start : start + _ROWS_PER_GATHER]].min(axis=0),
            )
        return min_hashes

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per band for each shingle set."""
        signatures = np.stack([self.signature(s) for s in sets]).reshape(
            -1, self.bands, self.rows
        )
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return combine_hashes([*signatures.transpose(2, 0, 1), band_ids]).view(np.int64)


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes as a strictly upper triangular matrix."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_idx = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[
        order
    ]
    is_first = np.ones(len(shingles), np.bool_)
    is_first[1:] = shingles[1:] != shingles[:-1]
    shingle_ids = np.cumsum(is_first, dtype=np.int32)
    doc_freq = np.bincount(shingle_ids).astype(np.int32)[shingle_ids]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    # Enumerate document pairs directly for rare shingles; use a matrix product for frequent ones.
    is_rare = (doc_freq > 1) & (doc_freq <= _RARE_SHINGLE_DOC_FREQ)
    rare_shingle_ids = shingle_ids[is_rare]
    rare_doc_idx = doc_idx[is_rare]
    for lag in range(1, min(_RARE_SHINGLE_DOC_FREQ, len(sets))):
        matches = np.flatnonzero(rare_shingle_ids[lag:] == rare_shingle_ids[:-lag])
        np.add.at(
            overlaps.ravel(),
            rare_doc_idx[matches] * len(sets) + rare_doc_idx[matches + lag],
            np.int32(1),
        )

    is_frequent = doc_freq > _RARE_SHINGLE_DOC_FREQ
    frequent_doc_idx = doc_idx[is_frequent]
    chunk_idx, col_idx = np.divmod(
        np.cumsum(is_first[is_frequent], dtype=np.int32) - 1, _DENSE_COLUMNS
    )
    for start, end in pairwise(lengths_to_offsets(np.bincount(chunk_idx))):
        incidence = np.zeros((len(sets), col_idx[end - 1] + 1), np.float32)
        incidence[frequent_doc_idx[start:end], col_idx[start:end]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return np.triu(overlaps, 1)


@dataclass(frozen=True)
class _SimilarityKernel:
    """Computes signatures, shingle sets and per-tile spanning forests on executors."""

    threshold: Fraction
    shingle_words: int
    hasher: CirculantMinHash

    def sign(self, texts: pa.Array) -> Columns:
        sets = list(shingle_sets(texts, self.shingle_words))
        return {
            "n_shingles": [len(s) for s in sets],
            "digest": [xxh3_128_digest(s.tobytes()) for s in sets],
            "buckets": list(self.hasher.buckets(sets)),
        }

    def shingle(self, texts: pa.Array) -> Columns:
        return {
            "shingles": [
                s.view(np.int64) for s in shingle_sets(texts, self.shingle_words)
            ]
        }

    def forest(self, tile: pa.Table) -> pa.Table:
        sets = list(shingle_sets(tile["text"].combine_chunks(), self.shingle_words))
        sizes = np.array([len(s) for s in sets])
        numerator, denominator = np.int64(self.threshold.as_integer_ratio())
        rows = zip(intersection_sizes(sets), sizes)
        left, right = np.nonzero(
            [
                overlap * denominator >= (sizes + n - overlap) * numerator
                for overlap, n in rows
            ]
        )
        ids, node_idx = np.unique(tile["id"].to_numpy(), return_inverse=True)
        root_ids = ids[min_reachable_nodes(len(ids), node_idx[left], node_idx[right])]
        return pa.table({"high": ids[root_ids < ids], "low": root_ids[root_ids < ids]})


@dataclass(frozen=True)
class _CandidateSearch:
    """Groups candidate pairs into tiles of bounded size for exact comparison."""

    similarity: _SimilarityKernel
    block_shingles: int

    def connect(self, unique_docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (`id`, `component_id`) for documents with distinct shingle sets.

        The document with the minimum id in each component is omitted.
        """
        members = self._in_blocks(_build_neighbourhoods(unique_docs), "leader")
        candidate_ids = materialize(
            members.selectExpr("explode(array(leader, id)) AS id").distinct()
        )
        texts = materialize(
            texts.join(broadcast_if_small(candidate_ids), "id", "left_semi").distinct()
        )
        tiles = members.selectExpr(
            "array(leader, block) tile", "explode(array(leader, id)) id"
        )
        components = find_components(self._links(tiles.distinct(), texts))

        multi_block_members = members.filter("n_blocks > 1").select(
            "leader", "id", "n_shingles"
        )
        if multi_block_members.isEmpty():
            return components
        unresolved = self._unsettled(
            _filter_unmerged_neighbourhoods(multi_block_members, components), texts
        )
        if unresolved.isEmpty():
            return components
        return find_components(
            self._links(self._crossing_tiles(unresolved), texts).union(components)
        )

    def _in_blocks(self, members: DataFrame, *keys: str) -> DataFrame:
        weight = F.greatest(
            "n_shingles", F.lit(self.block_shingles // _MAX_DOCS_PER_BLOCK)
        )
        return assign_blocks(members, keys, weight, self.block_shingles)

    def _unsettled(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the members that could still match a document in another component.

        A match requires at least a `threshold` fraction of a document's shingles to occur in one
        other document. Its overlap with all other components combined is an upper bound on that.
        """
        doc_components = materialize(members.select("id", "component_id").distinct())
        doc_shingles = with_arrow_columns(
            texts.join(broadcast_if_small(doc_components), "id"),
            [F.col("text")],
            self.similarity.shingle,
            "shingles array<long>",
        ).selectExpr("id", "component_id", "explode(shingles) AS shingle")
        overlaps = materialize(
            doc_shingles.join(
                broadcast_if_small(_find_multi_component_keys(doc_shingles, "shingle")),
                "shingle",
                "left_semi",
            )
            .groupBy("id")
            .agg(F.count("*").alias("overlap"))
        )
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        meets_threshold = (
            F.col("overlap") * denominator >= F.col("n_shingles") * numerator
        )
        return materialize(
            members.join(broadcast_if_small(overlaps), "id")
            .filter(meets_threshold)
            .drop("overlap")
        )

    def _crossing_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles covering a neighbourhood's pairs, except those within its largest component."""
        largest_components = materialize(
            members.groupBy("leader", "component_id")
            .count()
            .groupBy("leader")
            .agg(F.max(F.struct("count", "component_id")).component_id.alias("largest"))
        )
        marked = members.join(
            broadcast_if_small(largest_components), "leader"
        ).withColumn("outside", F.col("component_id") != F.col("largest"))
        block_assignments = self._in_blocks(marked, "leader", "outside")
        block_counts = materialize(
            block_assignments.groupBy("leader").agg(
                F.expr("max(if(outside, n_blocks, 0))").alias("n_outside"),
                F.expr("max(if(outside, 0, n_blocks))").alias("n_inside"),
            )
        )
        # Blocks outside the largest component are numbered from -1 down, those inside it from 0 up.
        paired_blocks = F.expr("sequence(-n_outside, if(outside, n_inside - 1, -1))")
        return (
            block_assignments.join(
                broadcast_if_small(block_counts.filter("n_outside > 0")), "leader"
            )
            .withColumn("own", F.expr("if(outside, -1 - block, block)"))
            .withColumn("other", F.explode(paired_blocks))
            .filter("own != other")
            .selectExpr(
                "array(leader, least(own, other), greatest(own, other)) AS tile", "id"
            )
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        similarity = self.similarity
        grouped = texts.join(tiles, "id").groupBy("tile")
        forests = grouped.applyInArrow(
            lambda tile: similarity.forest(tile), "high long, low long"
        )
        return materialize(forests.distinct())


def _build_neighbourhoods(unique_docs: DataFrame) -> DataFrame:
    """Return (`leader`, `id`, `n_shingles`) rows pairing each document with its bucket leaders."""
    doc_buckets = unique_docs.select(
        "id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    leaders = materialize(
        doc_buckets.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    members = doc_buckets.join(broadcast_if_small(leaders), "bucket").filter(
        "id != leader"
    )
    return materialize(members.select("leader", "id", "n_shingles").distinct())


def _find_multi_component_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the values of `key_col` that occur with more than one `component_id`."""
    spans_components = (F.min("component_id") < F.max("component_id")).alias("differ")
    return materialize(
        df.groupBy(key_col).agg(spans_components).filter("differ").select(key_col)
    )


def _filter_unmerged_neighbourhoods(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Add `component_id` to members and keep the neighbourhoods that span multiple components."""
    labelled = members.join(broadcast_if_small(components), "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
    return labelled.join(
        broadcast_if_small(_find_multi_component_keys(labelled, "leader")),
        "leader",
        "left_semi",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    hasher: CirculantMinHash | None = None,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Group near-duplicates and return each row's id, `n_shingles`, `component_id` and `kept`.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the minimum integer id in the connected component, and `kept` is true for the
    document with that id. Every match is verified on the full sets. The default `hasher` has a
    false negative rate of one in a million at the threshold, and lower above it. A task holds at
    most about 2 * `block_shingles` shingles, or two documents if those are larger.

    Null or blank text has no shingles and forms a singleton component. Rows with a null id have no
    component and are kept. Duplicate input rows produce duplicate output rows, and empty input
    gives empty output. Other columns are ignored.
    """
    hasher = hasher or CirculantMinHash.for_threshold(threshold)
    similarity = _SimilarityKernel(
        Fraction(threshold).limit_denominator(), shingle_words, hasher
    )
    search = _CandidateSearch(similarity, block_shingles)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text")
    )
    schema = "n_shingles long, digest binary, buckets array<long>"
    signatures = materialize(
        with_arrow_columns(texts, [F.col("text")], similarity.sign, schema).drop("text")
    )
    unique_docs = materialize(
        signatures.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("digest", "n_shingles", "buckets")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    components_by_digest = materialize(
        unique_docs.join(
            broadcast_if_small(search.connect(unique_docs, texts)), "id", "left"
        )
        .filter("copies > 1 OR component_id IS NOT NULL")
        .select("digest", F.coalesce("component_id", "id").alias("least"))
    )
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return signatures.join(
        broadcast_if_small(components_by_digest), "digest", "left"
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def keep_one_per_group(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the full rows marked `kept` by `find_near_duplicate_groups`, deduplicated by id."""
    dropped_or_duplicate_ids = materialize(
        groups.groupBy(id_col)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    unique_docs = docs.join(
        broadcast_if_small(dropped_or_duplicate_ids.select(id_col)), id_col, "left_anti"
    )
    duplicate_ids = dropped_or_duplicate_ids.filter("kept").select(id_col)
    if duplicate_ids.isEmpty():
        return unique_docs
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids), id_col, "left_semi"
    ).dropDuplicates([id_col])
    return unique_docs.union(deduplicated)
