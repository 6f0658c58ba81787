"""Key-based writes to a partitioned table whose file format does not support MERGE.

A row's key must determine its partition. Each function reads only the affected partitions, is safe
to retry after a crash, and assumes there are no concurrent writers to the table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import reduce
from itertools import accumulate, batched
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from flowsift.operators.bloom import CANDIDATE, mark_candidates
from flowsift.operators.dedupe import dedupe_flows
from flowsift.session import with_settings
from flowsift.sources.scratch import cached, staged
from flowsift.sources.tables import Table, align_to_schema, get_latest_versions

TARGET_FILE_BYTES = 128 * 2**20

_ROWS_PER_TASK = 250_000
_MAX_BROADCAST_KEYS = 200_000
_PARTITIONS_PER_REWRITE = 32
_COMPACTION_SETTINGS = {
    # Otherwise a union of single-partition DataFrames runs as one task.
    "spark.sql.unionOutputPartitioning": "false",
    # Concurrent writers let a task that writes only a few files skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
}


def insert_missing(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Append rows whose key is not in the table, deduplicated to the greatest row per key."""
    table.finish_interrupted()
    with _join_existing_rows(table, rows, key, compared=key) as joined_df:
        table.append(
            joined_df.filter(F.col("_rival").isNull()).drop("_rival"), rebalance=False
        )


def upsert_greatest(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Upsert the greatest row per key if it is new or compares greater than the existing row.

    Only partitions with updated rows are rewritten. Inserts into other partitions are appended,
    and rows that change nothing do not trigger a write to the table.
    """
    table.finish_interrupted()
    with _join_existing_rows(table, rows, key, compared=table.shown) as joined_df:
        if table.has_files():
            _write_upserts(table, joined_df, key)
        else:
            table.append(joined_df.drop("_rival"), rebalance=False)


def append_versions(
    table: Table, rows: DataFrame, key: Sequence[str], insert: str | None
) -> None:
    """Append rows from `with_version`, superseding existing rows without rewriting them.

    If the SQL condition `insert` is given, rows with a new key are written only if they satisfy it.
    """
    table.finish_interrupted()
    if insert:
        updates_df = rows.filter(f"NOT ({insert})")
        existing_df = table.read_partitions(table.partitions_of(updates_df))
        rows = rows.filter(insert).unionByName(
            _join(updates_df, existing_df, key, "left_semi")
        )
    table.append(rows)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition into files of about `target_bytes` and drop superseded versions.

    Skips partitions with a single file or an average file size of at least half the target.
    """
    if not table.partition_by or table.is_tied_to_a_stream():
        raise ValueError(
            f"{table.path} has no partitions, or a stream tracks its files by name"
        )
    table.finish_interrupted()
    # Compacted files are smaller than their combined inputs, so a second pass may be needed.
    previous_counts = None
    while (
        file_counts := _target_file_counts(table, target_bytes)
    ) and file_counts != previous_counts:
        session = with_settings(table.spark, _COMPACTION_SETTINGS)
        tuned_table = replace(table, spark=session, catalog_name=None)
        for batch in batched(file_counts.items(), _PARTITIONS_PER_REWRITE):
            _merge_files(tuned_table, dict(batch))
            table.refresh_catalog()
        previous_counts = file_counts


def _target_file_counts(table: Table, target_bytes: int) -> dict[str, int]:
    """Return the target file count for each partition that needs compaction."""
    return {
        partition: ceil(sum(sizes) / target_bytes)
        for partition, sizes in table.file_sizes().items()
        if len(sizes) > ceil(2 * sum(sizes) / target_bytes) > 0
    }


def _merge_files(table: Table, n_files: Mapping[str, int]) -> None:
    """Rewrite each partition with the number of files given in `n_files`.

    The journal has one folder per output file, each read by a single task, to avoid a shuffle.
    """
    df = _with_file_number(table, n_files)
    if "row_version" in df.columns:
        df = get_latest_versions(df).hint("rebalance", "_file")
    with table.journalled(df, filed_by=["_file"]) as journal_df:
        file_dfs = (
            journal_df.filter(f"_file = {n}").coalesce(1)
            for n in range(sum(n_files.values()))
        )
        compacted_df = reduce(lambda acc, file_df: acc.union(file_df), file_dfs)
        table.replace_partitions(compacted_df.drop("_file"), rebalance=False)


def _with_file_number(table: Table, n_files: Mapping[str, int]) -> DataFrame:
    """Read partitions and add an output `_file` number that evenly splits their concatenated files."""
    spans = []
    for (partition, count), first in zip(
        n_files.items(), accumulate(n_files.values(), initial=0)
    ):
        sizes = table.files_of(partition)
        files_per_byte = count / sum(sizes.values())
        last = first + count - 1
        for (path, size), offset in zip(
            sizes.items(), accumulate(sizes.values(), initial=0)
        ):
            start = first + offset * files_per_byte
            length = size * files_per_byte
            spans.append(
                {
                    "_path": path,
                    "_span": {"start": start, "length": length, "last": last},
                }
            )

    existing_df = table.read_partitions(n_files)
    spans_df = table.spark.createDataFrame(pa.Table.from_pylist(spans))
    file_no = F.floor(F.col("_span.start") + F.rand(0) * F.col("_span.length"))
    return (
        existing_df.select("*", F.col("_metadata.file_path").alias("_path"))
        .join(F.broadcast(spans_df), "_path", "left")
        .select(
            *existing_df.columns,
            F.coalesce(F.least(file_no, "_span.last"), F.lit(0)).alias("_file"),
        )
    )


def _join(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    join_condition = " AND ".join(f"l.`{name}` <=> r.`{name}`" for name in key)
    return left.alias("l").join(right.alias("r"), F.expr(join_condition), how)


def _count_rows_by_partition(table: Table, rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(table.partition_text()).count().collect())


def _write_upserts(table: Table, joined_df: DataFrame, key: Sequence[str]) -> None:
    """Write the rows from `_join_existing_rows` that are new or greater than the existing row."""
    is_new = F.col("_rival").isNull()
    partition = F.col("_partition")
    observation = Observation()
    upserts_df = (
        joined_df.filter(is_new | (F.struct(*table.shown) > F.col("_rival")))
        .select(*table.shown, (~is_new).alias("replaces"))
        # Materializing the partition column lets the rewrite and the append skip each other's files.
        .withColumn("_partition", table.partition_text())
        .observe(
            observation,
            F.collect_set(partition).alias("changed"),
            F.collect_set(F.when(F.col("replaces"), partition)).alias("outdated"),
            F.count_if("replaces").alias("n_beaten"),
        )
    )
    with staged(upserts_df) as changes_df:
        metrics = observation.get
        if rewrite_partitions := set(metrics["outdated"]):
            updates_df = changes_df.filter("replaces")
            # A broadcast join keeps unchanged rows clustered by partition, avoiding a rebalance.
            can_broadcast = metrics["n_beaten"] <= _MAX_BROADCAST_KEYS
            lookup_df = F.broadcast(updates_df) if can_broadcast else updates_df
            unchanged_df = _join(
                table.read_partitions(rewrite_partitions), lookup_df, key, "left_anti"
            )
            incoming_df = changes_df.filter(partition.isin(rewrite_partitions)).select(
                *table.shown
            )
            with table.journalled(unchanged_df.unionByName(incoming_df)) as journal_df:
                table.replace_partitions(journal_df, rebalance=not can_broadcast)
        if append_partitions := set(metrics["changed"]) - rewrite_partitions:
            inserts_df = changes_df.filter(partition.isin(append_partitions)).select(
                *table.shown
            )
            table.append(inserts_df, rebalance=False)


@contextmanager
def _join_existing_rows(
    table: Table, rows: DataFrame, key: Sequence[str], compared: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the greatest row per key, with the existing row's `compared` columns as `_rival`.

    A single shuffle co-locates a key's duplicates, its existing row and the rest of its partition,
    so the result can be written without repartitioning. One earlier pass over the keys is used both
    to size the tasks and to look up existing rows.
    """
    rows = align_to_schema(rows, table.columns).select(*table.shown)
    keys_df = rows.withColumns(_lookup_columns(table, key)).select(
        "_partition", "_digest"
    )
    with cached(keys_df) if table.has_files() else nullcontext():
        by_partition = keys_df.groupBy("_partition")
        counts = by_partition.agg(
            F.count("*"), F.approx_count_distinct("_digest")
        ).collect()
        row_counts = {partition: n_rows for partition, n_rows, _ in counts}
        if any(
            n_rows > max(_ROWS_PER_TASK, 1.25 * n_keys) for _, n_rows, n_keys in counts
        ):
            # Heavily duplicated keys could skew a task, so deduplicate map-side first.
            rows = dedupe_flows(rows, key).drop("copies")
            row_counts = {partition: n_keys for partition, _, n_keys in counts}

        combined_df = rows.withColumn("_stored", F.lit(False))
        candidates_df, match_counts = _find_candidate_matches(
            table, keys_df, key, row_counts
        )
        if match_counts:
            row_counts = {
                partition: n + match_counts.get(partition, 0)
                for partition, n in row_counts.items()
            }
            existing_df = candidates_df.select(*compared, F.lit(True).alias("_stored"))
            combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)

        key_window = Window.partitionBy("_task", *key).orderBy("_stored")
        yield (
            dedupe_flows(
                _repartition_by_task(table, combined_df, key, row_counts),
                ["_task", *key, "_stored"],
            )
            .withColumn("_rival", F.lead(F.struct(*compared)).over(key_window))
            .filter(~F.col("_stored"))
            .select(*table.shown, "_rival")
        )


def _lookup_columns(table: Table, key: Sequence[str]) -> dict[str, Column]:
    return {"_partition": table.partition_text(), "_digest": F.xxhash64(*key)}


def _find_candidate_matches(
    table: Table, keys_df: DataFrame, key: Sequence[str], row_counts: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the existing rows that may match `keys_df` and their estimated count per partition.

    Sparse partitions (those with few incoming rows) are Bloom-filtered so that a few late rows do
    not cause the whole partition to be shuffled. A partition that receives far fewer rows than
    average is assumed to be sparse, since counting its existing rows would need a second scan.
    """
    # Partition pruning needs a filter on the partition column itself, not its source expression.
    prunable_table = replace(table, partition_value=None)
    existing_df = prunable_table.read_partitions(row_counts)
    if not existing_df.inputFiles():
        return existing_df, {}
    mean_rows = sum(row_counts.values()) / len(row_counts)
    sparse = {partition: n for partition, n in row_counts.items() if n < mean_rows / 10}
    existing_counts = _count_rows_by_partition(
        prunable_table,
        existing_df.filter(~prunable_table.partition_text().isin(*sparse)),
    )
    sparse |= {
        partition: n
        for partition, n in row_counts.items()
        if existing_counts.get(partition, 0) > 2 * n
    }
    if sparse:
        is_sparse = F.col("_partition").isin(*sparse)
        existing_df = existing_df.withColumns(_lookup_columns(prunable_table, key))
        existing_df = mark_candidates(
            existing_df, keys_df.filter(is_sparse), F.col("_digest")
        )
        existing_df = existing_df.filter(F.col(CANDIDATE) | ~is_sparse)
    return existing_df, existing_counts | sparse


def _repartition_by_task(
    table: Table, rows: DataFrame, key: Sequence[str], row_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition by a `_task` ID, combining small partitions and splitting large ones by key."""
    total_rows = max(sum(row_counts.values()), 1)
    rows_per_task = min(
        _ROWS_PER_TASK, ceil(total_rows / table.spark.sparkContext.defaultParallelism)
    )
    spans = [
        {
            "_partition": partition,
            "_first": offset // rows_per_task,
            "_count": ceil(n / _ROWS_PER_TASK),
        }
        for (partition, n), offset in zip(
            row_counts.items(), accumulate(row_counts.values(), initial=0)
        )
    ]
    spans_schema = "array<struct<_partition: string, _first: int, _count: int>>"
    spans_df = rows.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(spans)), spans_schema))
    )
    task_id = F.zeroifnull(F.col("_first") + F.pmod(F.hash(*key), F.col("_count")))
    return (
        rows.join(
            F.broadcast(spans_df), table.partition_text() == F.col("_partition"), "left"
        )
        .select(*rows.columns, task_id.alias("_task"))
        .repartitionById(ceil(total_rows / rows_per_task), "_task")
    )
