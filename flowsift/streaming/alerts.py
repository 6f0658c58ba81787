"""Streaming exfiltration and DNS alerts on incoming flows.

Unless `forget_after` is set, arbitrarily late flows can still raise, update or withdraw alerts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import is_present
from flowsift.functions.numbers import positive_sum
from flowsift.functions.services import DNS_PORTS, has_dst_port
from flowsift.operators.detections import dns_risks, is_outbound
from flowsift.schemas import CONVERSATION_KEY
from flowsift.sources.tables import Warehouse
from flowsift.streaming.live import LiveTable, TumblingWindows, keep_current
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds


def stream_exfiltration_alerts(
    warehouse: Warehouse,
    flows: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    buckets: int = 4,
) -> LiveTable:
    """Maintain `exfiltration_alerts`, alerting as soon as a conversation exceeds the threshold.

    State holds one running total per outbound conversation, so use the RocksDB state store.
    `buckets` must not change for the lifetime of the table.
    """
    threshold_bytes = thresholds.exfiltration_bytes
    alerts = (
        flows.filter(is_outbound())
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.count("*").alias("flow_count"),
            F.sum("in_bytes").alias("total_bytes"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
            positive_sum("in_bytes").alias("most_ever"),
        )
        # A corrupt, negative byte count can bring the total back below the threshold.
        .filter(F.col("most_ever") > threshold_bytes)
        .drop("most_ever")
        .withColumn("withdrawn", F.col("total_bytes") <= threshold_bytes)
    )
    return keep_current(
        warehouse, "exfiltration_alerts", alerts, CONVERSATION_KEY, buckets
    )


def stream_dns_anomalies(
    warehouse: Warehouse,
    flows: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    forget_after: timedelta | None = None,
) -> LiveTable:
    """Maintain `dns_alerts` with daily alerts for high-volume or tunnelling DNS clients.

    A tunnelling alert is withdrawn if later, smaller flows lower the daily average to the threshold
    or below. State holds one entry per client per day.
    """
    is_high_volume = F.col("dns_queries") > thresholds.dns_flows_elevated
    is_tunnelling = F.coalesce(
        F.col("avg_bytes") > thresholds.dns_tunnel_bytes, F.lit(False)
    )

    def build_alerts(client_totals: DataFrame) -> DataFrame:
        # If no flow exceeded the threshold, the average never did, so there is no alert to withdraw.
        return client_totals.filter(
            is_high_volume | (F.col("largest") > thresholds.dns_tunnel_bytes)
        ).select(
            times.utc_day("period.start").alias("day"),
            "src_ip",
            "dns_queries",
            "avg_bytes",
            *dns_risks(F.col("dns_queries"), F.col("avg_bytes"), thresholds),
            (~(is_high_volume | is_tunnelling)).alias("withdrawn"),
        )

    daily_windows = TumblingWindows(
        flows.filter(has_dst_port(DNS_PORTS) & is_present("src_ip")),
        times.DAY,
        forget_after,
    )
    totals = daily_windows.totals(
        "src_ip",
        F.count("*").alias("dns_queries"),
        F.avg("in_bytes").alias("avg_bytes"),
        F.max("in_bytes").alias("largest"),
    )
    key = ("day", "src_ip")
    return daily_windows.keep_current(
        warehouse, "dns_alerts", totals, build_alerts, key, F.col("day")
    )
