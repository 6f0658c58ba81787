"""Evaluate alternative alert thresholds against analyst labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.services import DNS_PORTS, has_dst_port
from flowsift.operators.detections import is_outbound
from flowsift.operators.health import union_with_label
from flowsift.operators.summaries import (
    aggregate_by_conversation,
    flow_count,
    flow_count_with_bytes,
)
from flowsift.schemas import CONVERSATION_KEY, DNS_ANOMALY, EXFILTRATION
from flowsift.sources.scratch import materialize
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds


def latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label for each conversation as a `verdict` struct."""
    return (
        labels.dropna(subset=["risk_label"])
        .groupBy(*CONVERSATION_KEY)
        .agg(F.max(F.struct("labeled_at", "label_id", "risk_label")).alias("verdict"))
    )


def evaluate_thresholds(
    flows: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    steps: Sequence[int] = range(-6, 7),
) -> DataFrame:
    """Count alerts for four detections, scaling the threshold by 2^step for each `step`.

    An entity is positive if any of its conversations has the detection's target label, and
    negative if it has only other labels. Port scans have no label, so they only get alert counts.
    """
    conversations = materialize(
        aggregate_by_conversation(flows).join(
            latest_verdicts(labels), list(CONVERSATION_KEY), "left"
        )
    )

    def has_label(label: str) -> Column:
        return F.bool_or(F.col("verdict.risk_label") == label).alias("bad")

    bytes_sent = F.sum("in_bytes")
    dns_clients = conversations.filter(has_dst_port(DNS_PORTS)).groupBy("src_ip")
    outbound = conversations.filter(is_outbound()).groupBy(*CONVERSATION_KEY)
    query_count = flow_count(conversations)
    mean_bytes = F.try_divide(bytes_sent, flow_count_with_bytes(conversations))
    detections = {
        "port_scan": (
            thresholds.scan_ports,
            conversations.groupBy("src_ip").agg(
                F.count_distinct("dst_port"), F.lit(None).cast("boolean")
            ),
        ),
        "dns_volume": (
            thresholds.dns_flows_high,
            dns_clients.agg(query_count, has_label(DNS_ANOMALY)),
        ),
        "dns_tunneling": (
            thresholds.dns_tunnel_bytes,
            dns_clients.agg(mean_bytes, has_label(DNS_ANOMALY)),
        ),
        "exfiltration": (
            thresholds.exfiltration_bytes,
            outbound.agg(bytes_sent, has_label(EXFILTRATION)),
        ),
    }
    results = union_with_label(
        {name: _sweep_thresholds(*detections[name], steps) for name in detections},
        "detection",
    )
    has_ground_truth = F.col("detection") != "port_scan"
    return results.withColumns(
        {name: F.when(has_ground_truth, F.col(name)) for name in results.columns[-3:]}
    )


def _sweep_thresholds(
    base_threshold: float, entities: DataFrame, steps: Sequence[int]
) -> DataFrame:
    """Count alert outcomes per step. `entities` must end with score and boolean label columns."""
    scored = entities.toDF(*entities.columns[:-2], "score", "bad")
    is_positive = F.col("bad")

    def count_outcomes(step: int) -> Column:
        threshold = F.lit(base_threshold * 2.0**step)
        is_alert = (F.col("score") > threshold).eqNullSafe(True)
        return F.struct(
            F.lit(step).alias("step"),
            threshold.alias("threshold"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & is_positive).alias("true_alerts"),
            F.count_if(is_alert & ~is_positive).alias("false_alerts"),
            F.count_if(~is_alert & is_positive).alias("missed"),
        )

    return scored.agg(F.array(*map(count_outcomes, steps)).alias("outcomes")).select(
        F.inline("outcomes")
    )
