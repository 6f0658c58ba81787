"""Incremental ingestion from collector payloads to raw tables to OCSF events.

Every stage is stateless and commits a batch exactly once, both for readers and for the next
stage. A job can therefore stop at any point, including between stages, and late rows are never
dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowsift.functions.times import utc_day
from flowsift.operators import ocsf, routing
from flowsift.plans.ingest import IngestCounts
from flowsift.plans.parallel import run_parallel
from flowsift.schemas import RAW_TABLES, TABLES
from flowsift.sources.files import TempFolder
from flowsift.sources.merge import compact
from flowsift.sources.tables import Table, Warehouse
from flowsift.streaming.live import BATCHES_PER_FOLD
from flowsift.streaming.service import Service, batch_run_id, for_each_batch

Counters = Mapping[str, IngestCounts]

_log = logging.getLogger(__name__)
_NOTHING = IngestCounts(received=0, sent=0, errors=0)


def log_counters(counters: Counters) -> None:
    """Write each table's counters to the log."""
    for name, counts in counters.items():
        _log.info("%s: received=%d sent=%d errors=%d", name, *counts)


class StreamingIngest(Service):
    """Ingests streaming payloads into the three raw tables and the quarantine, parsing each once.

    A failed write to one table does not stop the stream or the other tables. Its records are
    counted as errors and saved in the outbox table `undelivered_<table>` for
    `retry_failed_writes`. `report` is called with the cumulative counters.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        payloads: DataFrame,
        report: Callable[[Counters], None] = log_counters,
    ):
        self._warehouse, self._report = warehouse, report
        self._receipts: dict[int, list[TempFolder | None]] = {}
        self._using_counters = Lock()
        table_names = (*RAW_TABLES, "ingest_quarantine", "ingest_counters")
        self._tables = {name: warehouse.table(name) for name in table_names}
        checkpoint = warehouse.folder("checkpoints", "ingest")
        writer = for_each_batch(
            routing.route_metrics(payloads), self._ingest, checkpoint
        )
        super().__init__([writer], reporters=[self._report_counters])

    def _report_counters(self) -> None:
        with self._using_counters:
            self._report(read_cumulative_counters(self._warehouse))

    def _ingest(self, routed_df: DataFrame, batch_id: int) -> None:
        # The previous batch is committed and will never be replayed.
        for commit_marker in filter(None, self._receipts.pop(batch_id - 1, ())):
            commit_marker.remove()
        if (batch_id + 1) % BATCHES_PER_FOLD == 0:
            with self._using_counters:
                compact(self._tables["ingest_counters"])
        run_id = batch_run_id(routed_df, batch_id)
        commit_markers = []
        counts_by_type = routing.ingest_counters(
            routed_df, F.col("telemetry_type")
        ).collect()
        counts_by_table = {
            routing.TABLE_BY_TYPE[row.telemetry_type]: row for row in counts_by_type
        }

        def write_table(name: str) -> IngestCounts:
            counts = counts_by_table[name]
            table_df = routing.select_table_rows(routed_df, name)
            outbox = _get_outbox_table(self._warehouse, name)
            # Rows already in the outbox are left to `retry_failed_writes`, even on batch replay.
            if not outbox.has_run(run_id):
                try:
                    commit_markers.append(self._tables[name].append(table_df, run_id))
                    return IngestCounts(counts.received, counts.sent, counts.errors)
                except (OSError, Py4JJavaError, PySparkException) as error:
                    _log.warning(
                        "%s refused a write, which waits for resend: %.300s",
                        name,
                        error,
                    )
            outbox.append(table_df.withColumn("run_id", F.lit(run_id)), run_id)
            return IngestCounts(counts.received, 0, counts.received)

        counters = run_parallel(self._warehouse.spark, counts_by_table, write_table)
        self._receipts[batch_id] = [
            *commit_markers,
            self._tables["ingest_quarantine"].append(
                routing.ingest_rejects(routed_df), run_id
            ),
            _record(self._tables["ingest_counters"], counters, run_id),
        ]


def retry_failed_writes(warehouse: Warehouse) -> None:
    """Write outbox records to their raw tables and update the counters. Idempotent."""
    counters_table = warehouse.table("ingest_counters")
    for name in RAW_TABLES:
        outbox = _get_outbox_table(warehouse, name)
        for run_id in outbox.file_sizes():
            retry_run_id = f"resend-{name}-{run_id}"
            failed_df = outbox.read_partitions([run_id]).drop("run_id")
            count = 0 if counters_table.has_run(retry_run_id) else failed_df.count()
            warehouse.table(name).append(failed_df, run_id)
            _record(counters_table, {name: IngestCounts(count, count, 0)}, retry_run_id)


def read_cumulative_counters(warehouse: Warehouse) -> Counters:
    """Return each raw table's counters, summed since the stream first started."""
    batch_counters = warehouse.table("ingest_counters").read()
    totals = batch_counters.groupBy("table_name").sum(*IngestCounts._fields)
    counts_by_table = {
        name: IngestCounts(*counts) for name, *counts in totals.collect()
    }
    return dict.fromkeys(RAW_TABLES, _NOTHING) | counts_by_table


def _get_outbox_table(warehouse: Warehouse, name: str) -> Table:
    schema = StructType([*TABLES[name].fields, StructField("run_id", StringType())])
    return warehouse.table(f"undelivered_{name}", schema, partition_by=["run_id"])


def _record(table: Table, counters: Counters, run_id: str) -> TempFolder | None:
    if not counters:
        return None
    values = ", ".join(str((name, *counts)) for name, counts in counters.items())
    counters_df = table.spark.sql(f"VALUES {values}").toDF(
        "table_name", *IngestCounts._fields
    )
    return table.append(counters_df.withColumn("day", utc_day(F.now())), run_id)


def stream_flows_to_bronze(warehouse: Warehouse, flows: DataFrame) -> Service:
    """Copy a stream of flows, unchanged, into the bronze table `netflow_stream`."""
    return Service([warehouse.table("netflow_stream").sink(flows)])


def stream_bronze_to_ocsf(
    warehouse: Warehouse,
    source_table: str,
    run_time: datetime | None = None,
    product: ocsf.Product = ocsf.DEFAULT_PRODUCT,
    profile: str = "stream",
) -> Service:
    """Map the flows that reach a table into `netflow_ocsf_stream`."""
    events = ocsf.to_ocsf(
        warehouse.table(source_table).stream(), profile, run_time, product
    )
    return Service([warehouse.table("netflow_ocsf_stream").sink(events)])


def stream_flows_to_ocsf(warehouse: Warehouse, flows: DataFrame, **kwargs) -> Service:
    """Stream flows to bronze, then to OCSF. Passes `kwargs` to `stream_bronze_to_ocsf`."""
    return stream_flows_to_bronze(warehouse, flows).then(
        stream_bronze_to_ocsf(warehouse, "netflow_stream", **kwargs)
    )


def posts_to_ocsf(warehouse: Warehouse, payloads: DataFrame, **kwargs) -> Service:
    """Stream payloads to raw tables, then to OCSF. Passes `kwargs` to `stream_bronze_to_ocsf`."""
    return StreamingIngest(warehouse, payloads).then(
        stream_bronze_to_ocsf(warehouse, "netflow_v9", **kwargs)
    )


def read_reconciled_events(
    warehouse: Warehouse, source_table: str = "netflow_v9"
) -> DataFrame:
    """Return the events of a stream that has caught up. Raises if flow and event counts differ."""
    events = warehouse.read("netflow_ocsf_stream")
    flow_count = warehouse.read(source_table).count()
    event_count = events.count()
    if flow_count != event_count:
        raise RuntimeError(
            f"{source_table} has {flow_count} flows, but {event_count} were mapped"
        )
    return events
