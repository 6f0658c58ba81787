"""Create and batch-load the telemetry tables."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.times import utc_day
from flowsift.operators import health, routing
from flowsift.operators.bloom import filter_candidates
from flowsift.plans.parallel import run_parallel
from flowsift.schemas import EVENT_LOGS, FLOWS, RAW_TABLES
from flowsift.sources import netflow_v5, syslog
from flowsift.sources.landing import compute_delivery_id, read_payloads
from flowsift.sources.merge import TARGET_FILE_BYTES, compact
from flowsift.sources.scratch import cached
from flowsift.sources.tables import Table, Warehouse

TELEMETRY_TABLES = (*RAW_TABLES, "netflow_ocsf")


class IngestCounts(NamedTuple):
    """Per-run counts of known-type metrics: `received`, written (`sent`), rejected (`errors`)."""

    received: int
    sent: int
    errors: int


def create_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Create the three raw tables and the OCSF table if they do not exist. Idempotent."""
    return {name: warehouse.table(name) for name in TELEMETRY_TABLES}


def append_tables(
    warehouse: Warehouse,
    dfs_by_table: Mapping[str, DataFrame],
    run_id: str | None = None,
) -> None:
    """Append each DataFrame to the table named by its key. Idempotent for a given `run_id`."""
    tables = {name: warehouse.table(name) for name in dfs_by_table}
    run_parallel(
        warehouse.spark,
        tables,
        lambda name: tables[name].append(dfs_by_table[name], run_id),
    )


def describe_tables(tables: Mapping[str, Table]) -> DataFrame:
    """Return each column's metadata and non-null count, using the catalog for registered tables."""

    def describe_table(table: Table) -> DataFrame:
        df = (
            table.spark.table(table.catalog_name)
            if table.catalog_name
            else table.read()
        )
        visible_fields = [field for field in df.schema if field.name in table.shown]
        column_stats = (
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(field.name).alias("filled_count"),
                F.lit(field.metadata.get("comment", "")).alias("comment"),
            )
            for position, field in enumerate(visible_fields, start=1)
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return health.union_with_label(
        {name: describe_table(table) for name, table in tables.items()}
    )


def compact_tables(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in the raw tables and return file and row statistics per day."""

    def compact_table(name: str) -> DataFrame:
        table = warehouse.table(name)
        sizes_before = table.file_sizes()
        compact(table, target_bytes)
        file_stats = {
            day: {
                "files_before": len(sizes_before.get(day, ())),
                "files_after": len(sizes),
                "bytes_after": sum(sizes),
            }
            for day, sizes in table.file_sizes().items()
        }
        stats_schema = "map<string, struct<files_before: long, files_after: long, bytes_after: long>>"
        partition_stats = F.from_json(F.lit(json.dumps(file_stats)), stats_schema)[
            F.col("partition")
        ]
        return (
            _count_rows_by_day(table)
            .select(
                "day", "row_count", "distinct_rows", F.inline(F.array(partition_stats))
            )
            .withColumn("table_comment", F.lit(table.description()).cast("string"))
        )

    return health.union_with_label(
        run_parallel(warehouse.spark, RAW_TABLES, compact_table)
    )


def _count_rows_by_day(table: Table) -> DataFrame:
    """Return `row_count` and exact `distinct_rows` for each day.

    A row with a unique hash has no duplicates, so only the rest are shuffled and compared in full.
    """
    partition_col = replace(table, partition_value=None).partition_text()
    hashed = table.read(with_partitions=True).withColumns(
        {"partition": partition_col, "digest": F.xxhash64(*table.shown)}
    )
    duplicate_hashes = hashed.groupBy("digest").count().filter(F.col("count") > 1)
    duplicate_counts = (
        filter_candidates(hashed, duplicate_hashes, F.col("digest"))
        .groupBy("day", "partition")
        .agg((F.count("*") - F.count_distinct(F.struct(*table.shown))).alias("copies"))
    )
    totals = table.row_counts().withColumn("partition", partition_col)
    return (
        duplicate_counts.unionByName(totals, allowMissingColumns=True)
        .groupBy("day", "partition")
        .agg(F.sum("row_count").alias("row_count"), F.sum("copies").alias("copies"))
        .fillna(0)
        .withColumn("distinct_rows", F.col("row_count") - F.col("copies"))
    )


def ingest_batch(
    warehouse: Warehouse, landing_dir: str, layout: str = "envelopes"
) -> IngestCounts:
    """Ingest all payloads in a landing directory.

    The run ID is derived from the directory's files, so a retry writes each row exactly once no
    matter where the first attempt failed. If the files change, the directory counts as a new
    delivery and is ingested in full.
    """
    payloads = read_payloads(warehouse.spark, landing_dir, layout)
    return ingest_posts(
        warehouse, payloads, compute_delivery_id(warehouse.spark, landing_dir)
    )


def ingest_posts(
    warehouse: Warehouse, payloads: DataFrame, run_id: str | None = None
) -> IngestCounts:
    """Append payload metrics to the raw tables, quarantine rejects and count unrouted metrics."""
    with cached(routing.route_metrics(payloads)) as routed:
        # This also populates the cache. The counts are returned only if every write succeeds.
        counts = routing.ingest_counters(routed).first()
        append_tables(
            warehouse,
            {
                **{
                    table: routing.select_table_rows(routed, table)
                    for table in RAW_TABLES
                },
                "ingest_quarantine": routing.ingest_rejects(routed),
                "unrouted_metrics": routing.count_unrouted_metrics(routed),
            },
            run_id,
        )
    return IngestCounts(**counts.asDict())


def read_ingest_ledger(warehouse: Warehouse) -> DataFrame:
    """Return record and byte totals per day and destination from the ingested tables."""
    ingested_dfs = (
        warehouse.read(name).select(
            utc_day("ingestion_time").alias("day"),
            F.lit(name).alias("destination"),
            *(["in_bytes"] if name == "netflow_v9" else []),
        )
        for name in RAW_TABLES
    )
    rejected_df = warehouse.read("ingest_quarantine").select(
        utc_day("received_at").alias("day"), F.col("reason").alias("destination")
    )
    # Unrouted metrics are pre-aggregated; every other row counts as one record.
    entries = warehouse.read("unrouted_metrics").select(
        "day", F.lit(routing.UNROUTED).alias("destination"), "records"
    )
    for df in (*ingested_dfs, rejected_df):
        table_entries = df.withColumn("records", F.lit(1))
        entries = entries.unionByName(table_entries, allowMissingColumns=True)
    return entries.groupBy("day", "destination").agg(
        F.sum("records").alias("records"), F.sum("in_bytes").alias("total_bytes")
    )


def quarantine_rejects(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Quarantine invalid records without ingesting valid ones; return the quarantine table."""
    quarantine = warehouse.table("ingest_quarantine")
    quarantine.append(
        routing.ingest_rejects(routing.route_metrics(payloads, tables=()))
    )
    return quarantine.read()


def load_packets(
    warehouse: Warehouse, packets: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Decode NetFlow v5 packets, append and return their flows, and quarantine invalid packets."""
    flows = netflow_v5.decode_netflow_v5(packets)
    append_tables(
        warehouse,
        {
            "netflow_v9": flows.select(*FLOWS.names),
            "packet_quarantine": netflow_v5.filter_rejected_packets(packets),
        },
        run_id,
    )
    return flows


def load_syslog_frames(
    warehouse: Warehouse, frames: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Append and return one row per syslog frame, including frames that fail to parse."""
    logs = syslog.parse_syslog(frames)
    warehouse.table("event_logs").append(logs.select(*EVENT_LOGS.names), run_id)
    return logs
