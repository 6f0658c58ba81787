"""SNMP trap analysis: link outages, device reboots and correlation with log messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import json_values as J
from flowsift.functions import times
from flowsift.functions.addresses import is_present
from flowsift.functions.evaluation import pushdown_barrier
from flowsift.functions.numbers import floor_div
from flowsift.operators.sequences import with_adjacent_rows

# Object identifiers of the standard linkDown and linkUp notifications.
LINK_DOWN_OID = ".1.3.6.1.6.3.1.1.5.3"
LINK_UP_OID = ".1.3.6.1.6.3.1.1.5.4"

INTERFACE_KEY = ("agent_address", "if_index")

# Uptime is a 32-bit counter in hundredths of a second.
_TICK_MICROS = 10_000
_UPTIME_WRAP_TICKS = 2**32


def filter_link_traps(traps: DataFrame) -> DataFrame:
    """Return linkDown and linkUp traps that have a device, an interface index and a timestamp."""
    J.allow_duplicate_json_keys(traps.sparkSession)
    raw_index = J.as_text("bindings", "$.ifIndex")
    has_valid_type = J.get_variant_type("bindings", "$.ifIndex").isin(
        "BIGINT", "STRING"
    )
    if_index = F.when(
        has_valid_type & raw_index.rlike(r"\A-?[0-9]+\z"), raw_index.try_cast("int")
    )
    return (
        traps.filter(
            F.col("trap_oid").isin(LINK_DOWN_OID, LINK_UP_OID)
            & is_present("agent_address")
            & F.col("ingestion_time").isNotNull()
        )
        .withColumn("bindings", pushdown_barrier(J.parse_strict("varbinds")))
        .select(
            "agent_address",
            pushdown_barrier(if_index).alias("if_index"),
            (F.col("trap_oid") == LINK_UP_OID).alias("is_up"),
            "ingestion_time",
        )
        .filter(F.col("if_index").isNotNull())
    )


def link_outages(
    traps: DataFrame, flap_window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return one row per interface outage, from a linkDown to the next linkUp, if any.

    An outage is `flapping` if it begins at most `flap_window` after the previous one ended.
    """
    order_cols = ("ingestion_time", "is_up")
    # Assume that each link is initially up.
    is_transition = F.col("is_up") != F.coalesce("previous.is_up", F.lit(True))
    transitions = (
        with_adjacent_rows(
            filter_link_traps(traps).distinct(), INTERFACE_KEY, order_cols, ["is_up"]
        )
        .filter(is_transition)
        .select(*INTERFACE_KEY, *order_cols)
    )
    link_uptime = times.micros_between("previous.ingestion_time", "ingestion_time")
    return (
        with_adjacent_rows(transitions, INTERFACE_KEY, order_cols, ["ingestion_time"])
        .filter(~F.col("is_up"))
        .select(
            *INTERFACE_KEY,
            F.col("ingestion_time").alias("down_at"),
            F.col("next.ingestion_time").alias("up_at"),
            times.seconds_between("ingestion_time", "next.ingestion_time").alias(
                "outage_seconds"
            ),
            F.coalesce(link_uptime <= times.to_micros(flap_window), F.lit(False)).alias(
                "flapping"
            ),
        )
    )


def detect_device_reboots(traps: DataFrame) -> DataFrame:
    """Detect device reboots from uptime resets, even if no coldStart trap was received.

    A device has rebooted if a trap's uptime is less than the time since its previous trap and the
    counter cannot have wrapped. A long-delayed trap sent just after an earlier reboot looks the
    same, so the next trap's uptime must also indicate the reset. A reboot seen only in a device's
    latest trap is reported with `confirmed` set to false.
    """
    uptime = F.col("trap_timestamp")
    order_cols = ("ingestion_time", "trap_timestamp")
    readings = (
        traps.filter(is_present("agent_address") & F.col("ingestion_time").isNotNull())
        .filter(uptime.between(0, _UPTIME_WRAP_TICKS - 1))
        .select("agent_address", *order_cols)
        .distinct()
    )
    prev_uptime = F.col("previous.trap_timestamp")
    elapsed = times.micros_between("previous.ingestion_time", "ingestion_time")
    elapsed_prev_to_next = times.micros_between(
        "previous.ingestion_time", "next.ingestion_time"
    )
    confirmed_by_next = (
        F.col("next.trap_timestamp") * _TICK_MICROS < elapsed_prev_to_next
    )
    is_reset = (uptime * _TICK_MICROS < elapsed) & F.coalesce(
        confirmed_by_next, F.lit(True)
    )
    may_have_wrapped = (_UPTIME_WRAP_TICKS - prev_uptime) * _TICK_MICROS <= elapsed
    boot_time = F.timestamp_micros(
        F.unix_micros("ingestion_time") - uptime * _TICK_MICROS
    )
    return (
        with_adjacent_rows(readings, ["agent_address"], order_cols, order_cols)
        .filter(is_reset & ~may_have_wrapped)
        .select(
            "agent_address",
            boot_time.alias("booted_at"),
            F.col("previous.ingestion_time").alias("last_trap_before"),
            floor_div(prev_uptime, 100).alias("uptime_seconds_before"),
            confirmed_by_next.isNotNull().alias("confirmed"),
        )
    )


def trap_log_correlation(
    traps: DataFrame, logs: DataFrame, tolerance: timedelta = times.MINUTE
) -> DataFrame:
    """For each trap, summarize its device's logs up to `tolerance` before or after it.

    A range join would be quadratic during a trap storm, when a device sends bursts of both traps
    and logs. Time is instead bucketed into slots of length `tolerance`, so the range on each side
    of a trap is the tail of one slot plus the head of the next. Four probe rows per trap are
    unioned with the logs and pick up running aggregates within each slot. Logs are pre-aggregated
    by timestamp, so each (slot, device) window partition has at most one log row per timestamp.
    """
    slot_micros = times.to_micros(tolerance)
    trap_key = ("agent_address", "trap_oid", "trap_time")
    trap_micros = F.unix_micros("trap_time")

    def build_probe(slot_offset: int, probe_micros: Column, frame: str) -> Column:
        slot = floor_div(trap_micros, slot_micros) + slot_offset
        return F.struct(
            slot.alias("slot"), probe_micros.alias("at"), F.lit(frame).alias("reads")
        )

    probe_array = F.array(
        build_probe(-1, trap_micros - slot_micros, "tail"),
        build_probe(0, trap_micros, "head"),
        build_probe(0, trap_micros + 1, "tail"),
        build_probe(1, trap_micros + slot_micros, "head"),
    )
    probes = (
        traps.filter(is_present("agent_address") & F.col("ingestion_time").isNotNull())
        .select("agent_address", "trap_oid", F.col("ingestion_time").alias("trap_time"))
        .distinct()
        .select(*trap_key, F.inline(probe_array))
    )
    log_totals = (
        logs.filter(is_present("source") & F.col("ingestion_time").isNotNull())
        .withColumn("at", F.unix_micros("ingestion_time"))
        .groupBy(F.col("source").alias("agent_address"), "at")
        .agg(
            F.count("*").alias("logs"),
            F.min("severity").alias("severity"),
            F.min("message").alias("message"),
        )
        .withColumn("slot", floor_div(F.col("at"), slot_micros))
    )
    probe_totals = _compute_probe_totals(
        probes.unionByName(log_totals, allowMissingColumns=True)
    )

    def with_distance(log: Column) -> Column:
        distance = F.abs(log["at"] - trap_micros).alias("distance")
        return F.when(log.isNotNull(), F.struct(distance, log.alias("log")))

    nearest = F.min(
        F.least(with_distance(F.col("earliest")), with_distance(F.col("latest")))
    )
    return probe_totals.groupBy(*trap_key).agg(
        F.coalesce(F.sum("logs"), F.lit(0)).alias("log_count"),
        F.min("severity").alias("worst_severity"),
        nearest["log"]["message"].alias("nearest_message"),
    )


def _compute_probe_totals(timeline: DataFrame) -> DataFrame:
    """Aggregate the logs in each probe's slot at or before it (`head`) or at or after (`tail`)."""
    slot_window = Window.partitionBy("slot", "agent_address")
    head_window = slot_window.orderBy("at")
    tail_window = slot_window.orderBy(F.desc("at"))
    log_entry = F.when(F.col("message").isNotNull(), F.struct("at", "message"))
    aggregates = {
        "logs": F.sum("logs"),
        "severity": F.min("severity"),
        "earliest": F.min(log_entry),
        "latest": F.max(log_entry),
    }
    is_head_probe = F.col("reads") == "head"
    return timeline.withColumns(
        {
            name: F.when(is_head_probe, agg.over(head_window)).otherwise(
                agg.over(tail_window)
            )
            for name, agg in aggregates.items()
        }
    ).filter(F.col("reads").isNotNull())
