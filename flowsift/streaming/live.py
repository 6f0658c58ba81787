"""Keyed merge-on-read tables maintained by streaming upserts.

Each batch appends its changed rows as new versions without rewriting data, so its cost scales with
the changes. Readers select the latest version per key, and periodic compaction drops old versions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.times import format_interval
from flowsift.sources.merge import append_versions, compact
from flowsift.sources.tables import Table, Warehouse, get_latest_versions, with_version
from flowsift.streaming.service import Service, batch_run_id, for_each_batch

BATCHES_PER_FOLD = 100


class LiveTable(Service):
    """A service that updates `table` by calling `process_batch` on each micro-batch.

    Spark replays the last batch after a failure, so `process_batch` must be idempotent.
    `hidden` lists the table's internal columns. Every `BATCHES_PER_FOLD` batches, the table and
    the auxiliary tables in `helpers` are compacted.
    """

    def __init__(
        self,
        stream: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, int], None],
        hidden: Sequence[str] = (),
        helpers: Sequence[Table] = (),
    ):
        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if (batch_id + 1) % BATCHES_PER_FOLD == 0:
                for target_table in (table, *helpers):
                    if not target_table.is_tied_to_a_stream():
                        compact(target_table)

        super().__init__(
            [for_each_batch(stream, process_and_compact, table.checkpoint)]
        )
        self.table = table
        self._hidden = hidden

    def current(self) -> DataFrame:
        """Return the latest version of each row, excluding withdrawn alerts."""
        latest_df = get_latest_versions(self.table.read())
        if "withdrawn" in latest_df.columns:
            latest_df = latest_df.filter(~F.col("withdrawn"))
        return latest_df.drop("withdrawn", "row_version", *self._hidden)


def create_versioned_table(
    warehouse: Warehouse,
    name: str,
    template_df: DataFrame,
    key: Sequence[str],
    **partition: Column,
) -> tuple[Table, Callable[[DataFrame, int], None]]:
    """Return a versioned table based on the schema of `template_df`, and its batch upsert function.

    `partition` names the partition column and derives it from the key. A row marked `withdrawn` is
    written only if the alert already exists, which leaves a tombstone recording the withdrawal.
    """
    key = list(dict.fromkeys([*key, *partition]))
    schema = with_version(template_df.withColumns(partition), key, 0).schema
    table = warehouse.table(name, schema, partition_by=[*partition])
    insert_condition = "NOT withdrawn" if "withdrawn" in template_df.columns else None

    def upsert(changes: DataFrame, batch_id: int) -> None:
        versions = with_version(changes.withColumns(partition), key, batch_id)
        append_versions(table, versions, key, insert_condition)

    return table, upsert


def keep_current(
    warehouse: Warehouse,
    name: str,
    aggregates: DataFrame,
    key: Sequence[str],
    buckets: int,
) -> LiveTable:
    """Upsert the changed groups of a streaming aggregation after each batch.

    The table is hash-partitioned by key into `buckets` buckets. That number must not change for
    the lifetime of the table.
    """
    bucket = F.pmod(F.hash(*key), F.lit(buckets))
    table, upsert = create_versioned_table(
        warehouse, name, aggregates, key, bucket=bucket
    )
    return LiveTable(aggregates, table, upsert, hidden=["bucket"])


class TumblingWindows:
    """Groups a stream of flows into epoch-aligned tumbling windows on `ingestion_time`.

    `forget_after` is an optional watermark delay, after which a window's state is evicted. Flows
    that arrive later cannot be aggregated, and are written unchanged to `<name>_late_flows`.
    """

    def __init__(
        self, flows: DataFrame, length: timedelta, forget_after: timedelta | None
    ):
        self._flows = flows
        self._forget_after = forget_after
        self._period = F.window("ingestion_time", format_interval(length)).alias(
            "period"
        )

    def totals(self, group_col: str, *agg_exprs: Column) -> DataFrame:
        """Aggregate by `period` and `group_col`. Flows with a null timestamp are excluded."""
        flows = self._flows
        if self._forget_after is not None:
            flows = flows.withWatermark(
                "ingestion_time", format_interval(self._forget_after)
            )
        return flows.groupBy(self._period, group_col).agg(*agg_exprs)

    def keep_current(
        self,
        warehouse: Warehouse,
        name: str,
        totals: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        day: Column,
    ) -> LiveTable:
        """Upsert each batch's changed `totals` after applying `transform`, partitioned by `day`."""
        table, upsert = create_versioned_table(
            warehouse, name, transform(totals), key, day=day
        )
        hidden = [] if "day" in key else ["day"]
        if self._forget_after is None:
            return LiveTable(
                totals,
                table,
                lambda df, batch_id: upsert(transform(df), batch_id),
                hidden,
            )

        late_table = warehouse.table(f"{name}_late_flows", self._flows.schema)

        def write_totals_and_late_flows(batch_df: DataFrame, batch_id: int) -> None:
            aggregates = batch_df.filter("flow IS NULL")
            flows = batch_df.filter("flow IS NOT NULL")
            upsert(transform(aggregates.drop("flow")), batch_id)
            # The watermark dropped a flow if and only if no aggregate of its window was updated.
            late_flows = flows.join(
                aggregates.select("period").distinct(), "period", "left_anti"
            )
            if not late_flows.isEmpty():
                late_table.append(
                    late_flows.select("flow.*"), batch_run_id(batch_df, batch_id)
                )

        input_flows = self._flows.select(
            self._period, F.struct(*self._flows.columns).alias("flow")
        )
        totals_and_flows = totals.unionByName(input_flows, allowMissingColumns=True)
        return LiveTable(totals_and_flows, table, write_totals_and_late_flows, hidden)
