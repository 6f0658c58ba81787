"""Store web pages in WARC files and fetch them by URL through a two-level capture index.

An archive is a directory on a file system accessible to both Spark and pyarrow:

- `*.warc.gz` hold the records, each compressed separately so that it can be read by byte range.
- `*.cdx.gz` are the index shards: captures sorted by URL key, in compressed blocks.
- `*.cdx.gz.idx` is a shard's sparse block index: the key range and byte range of each block.
- `shards/` is a Parquet table with the key range of each shard. It is written last.

Each task attempt writes to a unique file name, and only files reported by successful attempts
are referenced. Orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import gzip
import json
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any, Literal
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.frames import arrow_schema, broadcast_if_small, text_of
from flowsift.llm.warc_records import (
    NO_URL,
    RECORD_SCHEMA,
    serialize_record,
    parse_record,
)
from flowsift.sources import files
from flowsift.sources.scratch import materialize

Entry = dict[str, Any]
Scope = Literal["url", "host", "domain"]

_LOCATION_SCHEMA = "file string, offset long, length long"
_URL_PATTERN = r"(?s)^(?:[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?)?([^?#]*)\??([^#]*)"
_ROWS_PER_BATCH = 256
_BYTES_PER_READ_GROUP = 1 << 20


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key: `http://www.a.org/p?y=2&x=1#f` becomes `org,a)/p?x=1&y=2`.

    The scheme, user, `www.`, default ports and fragment are stripped, and query parameters are
    sorted. The host is reversed so that a site's pages sort together. Percent-escapes are decoded,
    so a URL has the same key as its encoded form in a record header. Non-URL text is treated as a
    path without a host.
    """
    url = F.coalesce(F.nullif(url, F.lit("")), F.lit(NO_URL))
    escaped = F.regexp_replace(url, "%(?![0-9A-Fa-f]{2})", "%25")
    # url_decode uses form decoding, so escape "+" to keep it from becoming a space.
    host, port, path, query = (
        F.url_decode(
            F.replace(
                F.regexp_extract(escaped, _URL_PATTERN, group), F.lit("+"), F.lit("%2B")
            )
        )
        for group in range(1, 5)
    )
    host_labels = F.split(
        F.regexp_replace(F.lower(host), r"^www[0-9]*\.|\.$", ""), r"\."
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")"),
        F.regexp_replace(path, "^$", "/"),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def _resolve_path(archive_dir: str, filename: str) -> tuple[fs.FileSystem, str]:
    if archive_dir.startswith("file:"):
        return fs.LocalFileSystem(), f"{archive_dir.removeprefix('file:')}/{filename}"
    return fs.FileSystem.from_uri(f"{archive_dir}/{filename}")


def _open_output(archive_dir: str, filename: str) -> pa.NativeFile:
    file_system, path = _resolve_path(archive_dir, filename)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def _open_input(archive_dir: str, filename: str) -> pa.NativeFile:
    file_system, path = _resolve_path(archive_dir, filename)
    return file_system.open_input_file(path)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[Entry]], Iterable[Entry]], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each non-empty partition, streaming them in small batches."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for entry in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        if (first := next(entries, None)) is not None:
            for results in batched(func(chain([first], entries)), _ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(results), output_schema)

    return df.mapInArrow(process_partition, schema)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original` (`page_id`, `url`) to each page that duplicates a lower-ID page's payload."""
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = materialize(
        pages.filter(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    original = F.when(F.col("first.page_id") < F.col("page_id"), F.col("first"))
    joined = pages.join(
        broadcast_if_small(duplicates, 64 + F.octet_length("first.url")),
        "content",
        "left",
    )
    return joined.select("page_id", "url", "payload", original.alias("original"))


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    block_entries: int = 1000,
    compression_level: int = 4,
) -> None:
    """Write one WARC record per page, plus the index, to a directory with no existing archive.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    integer ID is stored as a response, and the rest as revisits that refer to it and omit the
    payload.

    Null HTML becomes an empty payload, and a null or empty URL is written as `about:blank`.
    Characters that are invalid in a header are percent-encoded. A page without an ID is always a
    response, and duplicate rows produce duplicate records. Empty input produces an empty archive.
    Other columns are ignored.
    """
    archive_dir = files.make_folder(pages.sparkSession, archive_dir)
    if files.exists(pages.sparkSession, f"{archive_dir}/shards"):
        raise FileExistsError(f"{archive_dir} already holds an archive")
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_records(rows: Iterator[Entry]) -> Iterator[Entry]:
        filename, offset = f"{uuid4().hex}.warc.gz", 0
        with _open_output(archive_dir, filename) as sink:
            for page in rows:
                length = sink.write(
                    serialize_record(page, warc_date, compression_level)
                )
                yield {
                    "key": page["key"],
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length

    def write_shard(captures: Iterator[Entry]) -> Iterator[Entry]:
        filename = f"{uuid4().hex}.cdx.gz"
        offset = 0
        block_index = []
        with _open_output(archive_dir, filename) as sink:
            for block in batched(captures, block_entries):
                length = sink.write(
                    gzip.compress(json.dumps(block).encode(), compression_level)
                )
                key_range = {"first": block[0]["key"], "last": block[-1]["key"]}
                block_index.append(key_range | {"offset": offset, "length": length})
                offset += length
        with _open_output(archive_dir, f"{filename}.idx") as sink:
            sink.write(json.dumps(block_index).encode())
        yield {
            "first": block_index[0]["first"],
            "last": block_index[-1]["last"],
            "file": filename,
        }

    normalized = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        text_of(url_col).alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    keyed = _with_originals(normalized, min_revisit_bytes).withColumn(
        "key", url_key(F.col("url"))
    )
    captures = materialize(
        _map_partitions(keyed, write_records, f"key string, {_LOCATION_SCHEMA}")
    )
    # Include the record location in the sort key so that one URL can span many blocks and shards.
    sort_cols = ("key", "file", "offset")
    sorted_captures = captures.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    shards = _map_partitions(
        sorted_captures, write_shard, "first string, last string, file string"
    )
    shards.write.parquet(f"{archive_dir}/shards")


def _build_key_ranges(urls: DataFrame, url_col: str, scope: Scope) -> DataFrame:
    """Return the distinct key ranges (`low` to `high`, inclusive) to scan for the given URLs."""
    key = F.col("key")
    host = F.substring_index("key", ")", 1)

    def prefix_range(separator: str) -> Column:
        # The maximum code point sorts after anything else that can follow the prefix.
        low, high = (
            F.concat(host, F.lit(separator + suffix))
            for suffix in ("", chr(sys.maxunicode))
        )
        return F.struct(low.alias("low"), high.alias("high"))

    ranges_by_scope = {
        "url": [F.struct(key.alias("low"), key.alias("high"))],
        "host": [prefix_range(")")],
        "domain": [prefix_range(")"), prefix_range(",")],
    }
    if scope not in ranges_by_scope:
        raise ValueError(f"scope must be one of {list(ranges_by_scope)}, not {scope!r}")
    keys = urls.select(url_key(text_of(url_col)).alias("key"))
    return keys.select(F.inline(F.array(*ranges_by_scope[scope]))).distinct()


def _find_overlapping_entries(
    key_range: Entry, entries: Sequence[Entry], min_field: str, max_field: str
) -> Sequence[Entry]:
    """Binary search the sorted entries for those whose keys overlap `key_range`."""
    start = bisect_left(entries, key_range["low"], key=itemgetter(max_field))
    return entries[
        start : bisect_right(
            entries, key_range["high"], lo=start, key=itemgetter(min_field)
        )
    ]


def _partition_byte_ranges(byte_ranges: DataFrame) -> DataFrame:
    """Repartition byte ranges by file and offset bucket.

    Each row is tiny compared with the data it points to, so Spark must not coalesce these
    partitions by size. An explicit partition count prevents that.
    """
    num_partitions = int(
        byte_ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    offset_bucket = F.floor(F.col("offset") / _BYTES_PER_READ_GROUP)
    return byte_ranges.repartition(
        num_partitions, "file", offset_bucket
    ).sortWithinPartitions("file", "offset")


def _read_ranges(
    archive_dir: str, read_requests: Iterator[Entry]
) -> Iterator[tuple[bytes, Iterator[Entry]]]:
    """Read each byte range once and yield its data with its requests. The input must be sorted."""
    for filename, file_requests in groupby(read_requests, itemgetter("file")):
        with _open_input(archive_dir, filename) as source:
            for (offset, length), entries in groupby(
                file_requests, itemgetter("offset", "length")
            ):
                yield source.read_at(length, offset), entries


def find_captures(
    urls: DataFrame, archive_dir: str, url_col: str = "url", scope: Scope = "url"
) -> DataFrame:
    """Return one (`key`, `file`, `offset`, `length`) row per record matching any of `urls`.

    Depending on `scope`, a URL matches records with the same key, the same host, or the same host
    and all its subdomains. Each is a contiguous index range because hosts are reversed.

    The driver collects one row per shard, bounded by the number of shuffle partitions.
    Tasks search the block indexes, then read only the blocks that may contain their keys.
    """
    archive_dir = files.qualify_path(urls.sparkSession, archive_dir)
    shard_rows = (
        urls.sparkSession.read.parquet(f"{archive_dir}/shards").toArrow().to_pylist()
    )
    shards = sorted(shard_rows, key=itemgetter("first", "last"))

    def find_blocks(key_ranges: Iterator[Entry]) -> Iterator[Entry]:
        @lru_cache(maxsize=2)
        def load_block_index(filename: str) -> list[Entry]:
            with _open_input(archive_dir, f"{filename}.idx") as source:
                return json.loads(source.read())

        for key_range in key_ranges:
            for shard in _find_overlapping_entries(key_range, shards, "first", "last"):
                for block in _find_overlapping_entries(
                    key_range, load_block_index(shard["file"]), "first", "last"
                ):
                    yield block | key_range | {"file": shard["file"]}

    def search_blocks(read_requests: Iterator[Entry]) -> Iterator[Entry]:
        for data, entries in _read_ranges(archive_dir, read_requests):
            captures = json.loads(gzip.decompress(data))
            matches = (
                c
                for entry in entries
                for c in _find_overlapping_entries(entry, captures, "key", "key")
            )
            # Deduplicate, since a domain and its subdomain can match the same records.
            yield from {(c["file"], c["offset"]): c for c in matches}.values()

    key_ranges = _build_key_ranges(urls, url_col, scope).orderBy("low")
    blocks = _map_partitions(
        key_ranges, find_blocks, f"low string, high string, {_LOCATION_SCHEMA}"
    )
    return _map_partitions(
        _partition_byte_ranges(blocks), search_blocks, f"key string, {_LOCATION_SCHEMA}"
    )


def fetch_records(
    urls: DataFrame, archive_dir: str, url_col: str = "url", scope: Scope = "url"
) -> DataFrame:
    """Read each record matched by `find_captures` once, by byte range.

    The output follows `RECORD_SCHEMA`. A revisit has the size and digest of the full payload but a
    null `payload`, which `resolve_revisits` fills in. Input URLs are deduplicated, a null URL
    matches pages archived without one, and a URL that was never captured returns no rows.
    """
    archive_dir = files.qualify_path(urls.sparkSession, archive_dir)

    def read_records(captures: Iterator[Entry]) -> Iterator[Entry]:
        return (
            parse_record(gzip_member)
            for gzip_member, _ in _read_ranges(archive_dir, captures)
        )

    captures = _partition_byte_ranges(
        find_captures(urls, archive_dir, url_col, scope).drop("key")
    )
    return _map_partitions(captures, read_records, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, archive_dir: str) -> DataFrame:
    """Fill in the `payload` of each revisit from `fetch_records` using its original response.

    Each response is read once, however many revisits refer to it. All rows are preserved, and
    `payload` stays null if the response is missing from the archive.
    """
    records = materialize(records)
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.filter(is_revisit).drop("payload")
    join_keys = ["refers_to", "payload_digest"]
    originals = materialize(
        fetch_records(revisits, archive_dir, "refers_to_url")
        .filter(~is_revisit)
        .selectExpr("page_id AS refers_to", "payload_digest", "payload")
        .dropDuplicates(join_keys)
    )
    resolved = revisits.join(
        broadcast_if_small(originals, 64 + F.length("payload")), join_keys, "left"
    )
    return records.filter(~is_revisit).unionByName(resolved)
