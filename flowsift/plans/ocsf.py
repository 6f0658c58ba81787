"""Batch loads for OCSF tables: nested events, backfills, and preset silver and gold tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.operators import health, ocsf
from flowsift.operators.dedupe import dedupe_flows
from flowsift.operators.presets import Preset
from flowsift.plans.parallel import run_parallel
from flowsift.schemas import OCSF_EVENTS
from flowsift.sources.merge import upsert_greatest
from flowsift.sources.tables import Table, Warehouse


def get_or_create_event_table(
    warehouse: Warehouse, name: str = "netflow_ocsf"
) -> Table:
    """Return a table of nested OCSF events, creating it if needed."""
    return warehouse.table(name, OCSF_EVENTS)


def write_events(
    flows: DataFrame, target: Table, overwrite: bool = False, **mapping_options
) -> None:
    """Append or overwrite with one event per flow, passing `mapping_options` to `to_ocsf`."""
    write = target.overwrite if overwrite else target.append
    write(ocsf.to_ocsf(flows, **mapping_options))


def load_ocsf_batch(
    warehouse: Warehouse,
    flows: DataFrame,
    target: Table | None = None,
    overwrite: bool = False,
    **mapping_options,
) -> dict[str, DataFrame]:
    """Write flows as OCSF events, then write and return three validation reports.

    Loading the same flows twice creates duplicates unless `overwrite` is set.
    """
    target = target or get_or_create_event_table(warehouse)
    write_events(flows, target, overwrite, **mapping_options)
    events = target.read()
    reports = {
        "ocsf_load_counts": health.reconcile_counts(flows, events),
        "ocsf_load_largest": ocsf.largest_ocsf_events(events),
        "ocsf_load_directions": ocsf.direction_breakdown(events),
    }
    return run_parallel(
        warehouse.spark, reports, lambda name: warehouse.rebuild(name, reports[name])
    )


def backfill_events(
    flows: DataFrame,
    target: Table,
    first_day: date,
    last_day: date,
    profile: str = "rfc1918",
    run_time: datetime | None = None,
    product: ocsf.Product = ocsf.DEFAULT_PRODUCT,
) -> DataFrame:
    """Remap flows in a date range, overwrite only those partitions, and reconcile all days.

    Pass the `run_time` of the original load, since flows with no timestamp are assigned to its day.
    Backfills are idempotent, so an interrupted one can be rerun. A day that no longer has any flows
    keeps its events and appears as a mismatch in the reconciliation.
    """
    run_time = run_time or datetime.now(UTC)
    start = datetime.combine(first_day, time(), UTC)
    end = datetime.combine(last_day, time(), UTC) + times.DAY

    def in_range(timestamp: Column) -> Column:
        return (timestamp >= start) & (timestamp < end)

    # Filter on the column directly so predicate pushdown can skip row groups from other days.
    ingestion_time = F.col("ingestion_time")
    backfill_filter = in_range(ingestion_time) | (
        ingestion_time.isNull() & in_range(times.timestamp_or_now(run_time))
    )
    target.replace_partitions(
        ocsf.to_ocsf(flows.filter(backfill_filter), profile, run_time, product)
    )

    daily_totals = reconcile_daily_totals(
        flows, target.read(with_partitions=True), run_time
    )
    is_reloaded = F.col("day").between(first_day, last_day).alias("reloaded")
    return daily_totals.select("day", is_reloaded, *daily_totals.columns[1:])


def reconcile_daily_totals(
    flows: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Compare daily row and byte totals between the source flows and the target events."""
    day = times.utc_day(
        F.coalesce("ingestion_time", times.timestamp_or_now(run_time))
    ).alias("day")
    source_totals = flows.groupBy(day).agg(
        F.count("*").alias("source_rows"), F.sum("in_bytes").alias("source_bytes")
    )
    target_totals = events.groupBy("day").agg(
        F.count("*").alias("target_rows"),
        F.sum("traffic.bytes_in").alias("target_bytes"),
        F.count_if(F.col("connection_info.direction") == "Outbound").alias(
            "outbound_events"
        ),
    )
    count_cols = ["source_rows", "target_rows"]
    return (
        source_totals.join(target_totals, "day", "full")
        .fillna(0, [*count_cols, "outbound_events"])
        .select("day", *count_cols, "source_bytes", "target_bytes", "outbound_events")
    )


def load_preset(warehouse: Warehouse, source: DataFrame, preset: Preset) -> DataFrame:
    """Deduplicate by primary key, rebuild a preset's silver and gold rows; return the gold table.

    Deduplication runs on the source columns, before the bronze stage drops some. Presets may share
    a gold table: each overwrites only its own partition, named after its silver table.
    """
    deduped = dedupe_flows(source, preset.primary_key).drop("copies")
    silver_table, silver_df = _prepare_silver_stage(warehouse, deduped, preset)
    silver_table.overwrite(silver_df)
    events = preset.to_gold(deduped, silver_table.read())
    gold_schema = events.withColumn("preset", F.lit(preset.silver_table)).schema
    gold_table = warehouse.table(
        preset.gold_table, gold_schema, partition_by=["preset"]
    )
    gold_table.overwrite_partition(preset.silver_table, events)
    return gold_table.read().drop("preset")


def load_registry(
    warehouse: Warehouse,
    read_source: Callable[[str], DataFrame],
    presets: Sequence[Preset],
) -> dict[str, DataFrame]:
    """Load each preset from its source table and return the gold tables by name.

    Nothing is written unless every source exists, every preset is compatible with its source, and
    the presets have no conflicting gold schemas or table names.
    """
    sources = {
        preset.source_table: read_source(preset.source_table) for preset in presets
    }
    gold_schemas: dict[str, list] = {}
    for preset in presets:
        schema = preset.stages(sources[preset.source_table]).gold.dtypes
        if gold_schemas.setdefault(preset.gold_table, schema) != schema:
            raise ValueError(
                f"the presets disagree on the columns of {preset.gold_table}"
            )
    table_names = [
        *sources,
        *(preset.silver_table for preset in presets),
        *gold_schemas,
    ]
    if len(set(table_names)) < len(table_names):
        raise ValueError(
            f"one preset would overwrite a table of another: {sorted(table_names)}"
        )
    return {
        p.gold_table: load_preset(warehouse, sources[p.source_table], p)
        for p in presets
    }


def upsert_silver(warehouse: Warehouse, batch_df: DataFrame, preset: Preset) -> Table:
    """Upsert a batch into a preset's silver table and return the table without reading it.

    The greatest row for each key is kept, so the upsert is idempotent and independent of batch
    order. Only the batch's hourly partitions are listed, and a partition is rewritten only if one
    of its existing rows is superseded.
    """
    silver_table, silver_df = _prepare_silver_stage(warehouse, batch_df, preset)
    upsert_greatest(silver_table, silver_df, preset.silver_key)
    return silver_table


def _prepare_silver_stage(
    warehouse: Warehouse, df: DataFrame, preset: Preset
) -> tuple[Table, DataFrame]:
    """Return the silver table, partitioned hourly on the key's timestamp, and the rows to write."""
    silver_df = preset.to_silver(df)
    table = warehouse.table(
        preset.silver_table, silver_df.schema, by_hour_of=preset.silver_key[0]
    )
    return table, silver_df
