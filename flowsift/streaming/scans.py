"""Streaming port scan detection over sliding windows.

Exact distinct counts in a state store would put all targets of a scanner into one entry, which
could never be evicted without dropping late flows. Instead, each batch appends its contacts to a
table partitioned by hour. The affected sources' windows are recomputed from only those partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_present
from flowsift.operators.bloom import filter_candidates
from flowsift.operators.detections import scan_risk
from flowsift.schemas import PORT_SCAN_ALERTS, SCAN_CONTACTS
from flowsift.sources.scratch import cached
from flowsift.sources.tables import Warehouse
from flowsift.streaming.live import LiveTable, create_versioned_table
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds


@dataclass(frozen=True)
class SlidingWindows:
    """Windows spanning `slots` time slots of length `slide`, each indexed by its first slot."""

    slide: timedelta = timedelta(minutes=5)
    slots: int = 2

    def start(self, index_col: str) -> Column:
        """Return the start timestamp of a slot or window."""
        return times.bucket_start(F.col(index_col), self.slide)

    def holding(self, slot_col: str) -> Column:
        """Explode a slot into one row per window that contains it."""
        return F.explode(F.sequence(F.col(slot_col) - self.slots + 1, slot_col))

    def slots_of(self, window_col: str) -> Column:
        """Explode a window into one row per slot."""
        return F.explode(F.sequence(window_col, F.col(window_col) + self.slots - 1))


DEFAULT_SLIDING_WINDOWS = SlidingWindows()


def stream_port_scans(
    warehouse: Warehouse,
    flows: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    windows: SlidingWindows = DEFAULT_SLIDING_WINDOWS,
) -> LiveTable:
    """Maintain `port_scan_alerts`: sources that contact many distinct ports within one window."""
    contacts_table = warehouse.table(
        "scan_contacts", SCAN_CONTACTS, by_hour_of="slot_start"
    )
    alerts_table, upsert_alerts = create_versioned_table(
        warehouse,
        "port_scan_alerts",
        warehouse.spark.createDataFrame([], PORT_SCAN_ALERTS),
        key=["window_start", "src_ip"],
        day=times.utc_day("window_start"),
    )
    contacts = flows.filter(
        is_present("src_ip") & F.col("ingestion_time").isNotNull()
    ).select(
        times.bucket_index("ingestion_time", windows.slide).alias("slot"),
        "src_ip",
        "dst_ip",
        "dst_port",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot_start = windows.start("slot").alias("slot_start")
        is_new = F.col("batch") == batch_id
        batch_counts = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("flows")
        )
        batch_counts = batch_counts.select(
            "*", slot_start, F.lit(batch_id).alias("batch")
        )

        affected_windows = _explode_windows(batch_df, windows)
        required_slots = affected_windows.select(
            windows.slots_of("window").alias("slot"), "src_ip"
        )
        # List the partitions before appending the batch, so its own files are not read back.
        stored_counts = contacts_table.read_partitions(
            contacts_table.partitions_of(required_slots.select(slot_start))
        )
        prior_counts = stored_counts.filter(~is_new).join(
            required_slots.distinct(), ["slot", "src_ip"], "left_semi"
        )
        with cached(batch_counts.unionByName(prior_counts)) as contact_counts:
            contacts_table.append(contact_counts.filter(is_new))
            candidate_windows = _explode_windows(
                _find_candidate_slots(contact_counts, windows, thresholds), windows
            )
            # The Bloom filter keeps or drops all rows of a source's window, so counts stay exact.
            key_hash = F.xxhash64("window", "src_ip")
            candidates = filter_candidates(
                _explode_windows(contact_counts, windows), candidate_windows, key_hash
            )
            # Distinct counts expand the rows, so partitions sized by input would be too large.
            num_partitions = int(
                batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            candidates = candidates.repartition(num_partitions, *batch_df.columns)
            # Deduplicate because a replayed batch appends the same counts again.
            upsert_alerts(
                _compute_updated_alerts(
                    candidates.distinct(), is_new, windows, thresholds
                ),
                batch_id,
            )

    return LiveTable(
        contacts, alerts_table, process_batch, hidden=["day"], helpers=[contacts_table]
    )


def _explode_windows(contacts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Repeat each row for every `window` that contains its slot."""
    return contacts.withColumn("window", windows.holding("slot"))


def _find_candidate_slots(
    contacts: DataFrame, windows: SlidingWindows, thresholds: Thresholds
) -> DataFrame:
    """Return the slots in which a source may be scanning.

    To exceed the threshold in a window, a source must exceed threshold / slots in at least one
    slot. This cheap row count prunes nearly every window before the distinct aggregation.
    """
    counts = contacts.groupBy("slot", "src_ip").count()
    return counts.filter(F.col("count") * windows.slots > thresholds.scan_ports)


def _compute_updated_alerts(
    contacts: DataFrame, is_new: Column, windows: SlidingWindows, thresholds: Thresholds
) -> DataFrame:
    """Return alerts for windows with a new contact.

    Other windows are unchanged, and their rows in `contacts` may be incomplete.
    """
    port_count = F.col("unique_dst_ports")
    return (
        contacts.groupBy(windows.start("window").alias("window_start"), "src_ip")
        .agg(
            F.count_distinct("dst_port").alias("unique_dst_ports"),
            F.count_distinct("dst_ip").alias("unique_dst_ips"),
            F.sum("flows").alias("flow_count"),
            F.bool_or(is_new).alias("touched"),
        )
        .filter(F.col("touched") & (port_count > thresholds.scan_ports))
        .drop("touched")
        .withColumn("scan_risk", scan_risk(port_count, thresholds))
    )
