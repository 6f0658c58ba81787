"""Find passages of benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Texts are tokenised into words (runs of ASCII letters, digits and non-ASCII characters) with A-Z
lowercased, so matching ignores differences in case, spacing and punctuation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.frames import Columns, with_arrow_columns, text_of, temp_column_name
from flowsift.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    b if re.match(_WORD_PATTERN, chr(b)) else ord(" ") for b in range(256)
).lower()
_PASSAGES_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, passages {_PASSAGES_TYPE}"
)


def extract_benchmark_ngrams(
    benchmark: DataFrame, window: int, id_col: str, text_cols: Sequence[str]
) -> DataFrame:
    """Return distinct (`pattern`, `item_id`) rows for all n-grams of `window` words.

    A text with fewer than `window` words becomes a single pattern.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    patterns = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    return (
        benchmark.select(
            F.col(id_col).cast("string").alias("item_id"),
            F.explode(F.array(*map(text_of, text_cols))).alias("text"),
        )
        .select(
            "item_id",
            F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
        )
        .filter(F.size("words") > 0)
        .select(F.explode(patterns).alias("pattern"), "item_id")
        .distinct()
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    text: bytes, ranges: list[list[int]]
) -> list[tuple[int, int, int, int]]:
    """Append to each word range its start and end code point offsets in the original text."""
    if not ranges:
        return []
    word_spans = np.fromiter(
        (m.span() for m in re.finditer(_WORD_PATTERN, text.decode())), (np.int32, 2)
    )
    return [
        (start, end, word_spans[start, 0], word_spans[end - 1, 1])
        for start, end in ranges
    ]


class _NgramScanner:
    """Scans texts for a set of n-grams. The automaton is built once per task."""

    def __init__(self, ngrams: pa.Table):
        self._windows = ngrams

    @cached_property
    def _items(self) -> dict[str, list[str | None]]:
        # The automaton treats UTF-8 bytes as characters. Space padding enforces word boundaries.
        ids_by_pattern = defaultdict(list)
        for row in self._windows.to_pylist():
            ids_by_pattern[f" {row['pattern']} ".encode().decode("latin-1")].append(
                row["item_id"]
            )
        return ids_by_pattern

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern in self._items:
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        return automaton

    def _search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        normalized = b" ".join([b"", *words, b""]).decode("latin-1")
        ranges = []
        patterns = set()
        position = 0
        end_word = 0
        for match_end, pattern in (
            self._automaton.iter(normalized) if self._items else ()
        ):
            end_word += normalized.count(" ", position, match_end)
            position = match_end
            ranges.append((end_word - pattern.count(" ") + 1, end_word))
            patterns.add(pattern)
        return ranges, {
            item_id
            for p in patterns
            for item_id in self._items[p]
            if item_id is not None
        }

    def __call__(self, texts: pa.Array, earlier: pa.Array) -> Columns:
        columns = defaultdict(list)
        for text, prior_hits in zip(
            texts.cast(pa.binary()).to_pylist(), earlier.to_pylist()
        ):
            words = text.translate(_NORMALIZATION_TABLE).split()
            ranges, item_ids = self._search(words)
            if prior_hits:
                ranges += [
                    (p["first_word"], p["end_word"]) for p in prior_hits["passages"]
                ]
                item_ids.update(prior_hits["item_ids"])
            passages = _merge_ranges(ranges)
            columns["n_words"].append(len(words))
            columns["n_hit"].append(sum(end - start for start, end in passages))
            columns["item_ids"].append(sorted(item_ids))
            columns["passages"].append(_add_char_offsets(text, passages))
        return columns


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    max_pattern_bytes: int = 4 << 20,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with the benchmark.

    `n_words` is the word count and `n_hit` the number of words covered by a matching n-gram.
    `item_ids` lists the matched benchmark items, sorted as strings. `passages` holds the maximal
    runs of matched words, as end-exclusive word indices and code point offsets in the original
    text. Pass the question and answer columns in `item_text_cols`; n-grams never span columns.

    Normally one automaton holds all n-grams and the corpus is scanned once without a shuffle. The
    automaton uses at most about 50 times `max_pattern_bytes` of memory. If the n-grams exceed
    `max_pattern_bytes`, they are sharded, with one scan per shard and the same result.

    All rows are preserved regardless of length, including duplicates. Null or empty text has no
    words. Items without words match nothing, items with a null id match but are omitted from
    `item_ids`, and duplicate items count once. Either input may be empty. Existing columns with
    the output names are replaced.
    """
    ngrams = materialize(
        extract_benchmark_ngrams(benchmark, window, item_id_col, item_text_cols)
    )
    total_bytes = ngrams.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "pattern", "item_id")))
    ).first()[0]
    n_shards = max(1, ceil((total_bytes or 0) / max_pattern_bytes))
    no_hits = F.lit(None).cast(
        f"struct<item_ids: array<string>, passages: {_PASSAGES_TYPE}>"
    )

    def scan_shard(df: DataFrame, shard: int, earlier: Column = no_hits) -> DataFrame:
        shard_df = ngrams.filter(
            F.pmod(F.xxhash64("pattern", "item_id"), F.lit(n_shards)) == shard
        )
        return with_arrow_columns(
            df,
            [text_of(text_col), earlier],
            _NgramScanner(shard_df.toArrow()),
            _CONTAMINATION_SCHEMA,
        )

    if n_shards == 1:
        return scan_shard(docs, 0)

    join_key = temp_column_name()
    hits_col = temp_column_name()
    id_and_text = F.concat_ws(" ", F.col(id_col).cast("string"), text_of(text_col))
    keyed_df = docs.withColumn(join_key, F.sha2(id_and_text, 256))
    shard_hits = (
        materialize(
            scan_shard(keyed_df, shard)
            .filter("n_hit > 0")
            .select(join_key, "item_ids", "passages")
        )
        for shard in range(1, n_shards)
    )
    agg_exprs = [
        F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "passages")
    ]
    hits_df = (
        reduce(DataFrame.union, shard_hits)
        .groupBy(join_key)
        .agg(F.struct(*agg_exprs).alias(hits_col))
    )
    return scan_shard(
        keyed_df.join(hits_df, join_key, "left"), 0, F.col(hits_col)
    ).drop(join_key, hits_col)
