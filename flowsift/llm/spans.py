"""Find, format and mask text spans with native Spark expressions (no Python UDFs).

A span is a struct of zero-based code point offsets: `start` (inclusive) and `end` (exclusive).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsift.functions.evaluation import evaluate_once

_SCAN_BLOCK = 256
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _cumulative_sum(values: Column) -> Column:
    """Return the cumulative sum of a non-empty array, computed in blocks as each append makes a copy."""

    def prefix_sums(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items), F.lit(_SCAN_BLOCK))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _SCAN_BLOCK)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(prefix_sums(block_sums, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    prefix_sums(block, offset), 2, _SCAN_BLOCK
                ),
            )
        )

    return evaluate_once(evaluate_once(values, split_into_blocks), accumulate_blocks)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (`value`, `start`, `end`) structs."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            matches,
            _cumulative_sum(segment_lengths),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def format_spans(spans: Column) -> Column:
    """Format spans that have a `kind` field as comma-separated `kind:start:end`, preserving order."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def mask_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range covered by spans with `replacement`, leaving other text as is."""
    valid_text = F.make_valid_utf8(text)
    # With starts and ends sorted independently, each gap runs from the n-th end to the next start.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), 0).alias("start"),
        F.array_append(F.sort_array(spans["start"]), F.length(valid_text)).alias("end"),
    )
    unmasked_ranges = F.filter(
        gaps, lambda g, i: (g.start < g.end) | (i == 0) | (i == F.size(spans))
    )

    # UTF-32 is fixed-width, so a segment can be sliced without scanning the preceding characters.
    def extract_segment(utf32: Column, gap: Column) -> Column:
        segment = F.substring(utf32, gap.start * 4 + 1, (gap.end - gap.start) * 4)
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

    segments = evaluate_once(
        F.encode(valid_text, "UTF-32"),
        lambda utf32: F.transform(
            unmasked_ranges, lambda gap: extract_segment(utf32, gap)
        ),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, replacement)).otherwise(
        text
    )
