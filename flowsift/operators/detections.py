"""Standard detections from the security runbook.

The rules are implemented as column functions, which are shared with the streaming alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.addresses import ip_type, is_present, is_private
from flowsift.functions.numbers import KB, megabytes, rounded_ratio
from flowsift.functions.services import DNS_PORTS, has_dst_port
from flowsift.operators.ocsf import flatten_events
from flowsift.operators.ranking import sort_descending, top_k, with_distinct_counts
from flowsift.operators.summaries import flow_count, flow_count_with_bytes
from flowsift.schemas import CONVERSATION_KEY
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds

# Risk labels shown to analysts. The emoji are part of the values.
SCAN_CRITICAL = "🔴 Critical"
SCAN_HIGH = "🟠 High"
SCAN_MEDIUM = "🟡 Medium"
DNS_HIGH = "🔴 High Volume"
DNS_ELEVATED = "🟠 Elevated"
DNS_NORMAL = "🟢 Normal"
TUNNELING = "⚠️ Possible Tunneling"
NO_TUNNELING = "✅ Normal"


def scan_risk(port_count: Column, thresholds: Thresholds) -> Column:
    """Return the risk label for a source already known to exceed the port scan threshold."""
    return (
        F.when(port_count > thresholds.scan_ports_critical, SCAN_CRITICAL)
        .when(port_count > thresholds.scan_ports_high, SCAN_HIGH)
        .otherwise(SCAN_MEDIUM)
    )


def dns_risks(
    query_count: Column, mean_bytes: Column, thresholds: Thresholds
) -> list[Column]:
    """Return the `volume_risk` and `tunneling_risk` columns for a DNS client."""
    volume = (
        F.when(query_count > thresholds.dns_flows_high, DNS_HIGH)
        .when(query_count > thresholds.dns_flows_elevated, DNS_ELEVATED)
        .otherwise(DNS_NORMAL)
    )
    tunneling = F.when(mean_bytes > thresholds.dns_tunnel_bytes, TUNNELING).otherwise(
        NO_TUNNELING
    )
    return [volume.alias("volume_risk"), tunneling.alias("tunneling_risk")]


def is_outbound() -> Column:
    """Return whether a flow's source is internal and its destination is present and external."""
    return is_private("src_ip", "runbook") & ~is_private("dst_ip", "runbook")


def port_scanners(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return sources whose distinct destination port count exceeds the scan threshold."""
    source_stats = flows.groupBy("src_ip").agg(
        F.count_distinct("dst_port").alias("unique_dst_ports"),
        flow_count(flows).alias("flow_count"),
        megabytes(F.sum("in_bytes")).alias("total_mb"),
    )
    return source_stats.filter(F.col("unique_dst_ports") > thresholds.scan_ports)


def port_scans(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, k: int = 30
) -> DataFrame:
    """Return the top `k` port scanners by distinct destination ports, with risk labels."""
    top_scanners = top_k(
        port_scanners(flows, thresholds), k, "unique_dst_ports", ["src_ip"]
    )
    report = with_distinct_counts(
        top_scanners, flows, "src_ip", unique_dst_ips="dst_ip"
    ).select(
        "src_ip",
        ip_type("src_ip").alias("ip_type"),
        "unique_dst_ports",
        "unique_dst_ips",
        "flow_count",
        "total_mb",
        scan_risk(F.col("unique_dst_ports"), thresholds).alias("scan_risk"),
    )
    return top_k(report, k, "unique_dst_ports", ["src_ip"])


def exfiltration_candidates(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, k: int = 30
) -> DataFrame:
    """Return the `k` largest outbound conversations that exceed the exfiltration threshold."""
    bytes_sent = F.sum("in_bytes")
    candidates = (
        flows.filter(is_outbound())
        .groupBy(*CONVERSATION_KEY)
        .agg(
            bytes_sent.alias("sent"),
            flow_count(flows).alias("flow_count"),
            F.sum("in_packets").alias("total_packets"),
            flow_count_with_bytes(flows).alias("sized_flows"),
        )
        .filter(F.col("sent") > thresholds.exfiltration_bytes)
        .select(
            *CONVERSATION_KEY,
            "flow_count",
            megabytes(F.col("sent")).alias("total_mb"),
            "total_packets",
            rounded_ratio(F.col("sent"), F.col("sized_flows") * KB, 1).alias(
                "avg_kb_per_flow"
            ),
        )
    )
    return top_k(candidates, k, "total_mb", CONVERSATION_KEY)


def dns_anomalies(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each DNS client's volume and tunneling risk, sorted by descending query count."""
    bytes_sent = F.sum("in_bytes")
    flows_with_bytes = flow_count_with_bytes(flows)
    client_stats = (
        flows.filter(has_dst_port(DNS_PORTS))
        .groupBy("src_ip")
        .agg(
            flow_count(flows).alias("dns_queries"),
            rounded_ratio(bytes_sent, KB, 1).alias("total_kb"),
            rounded_ratio(bytes_sent, flows_with_bytes, 0).alias("avg_bytes_per_query"),
            F.count_distinct("dst_ip").alias("unique_dns_servers"),
            *dns_risks(
                flow_count(flows),
                F.try_divide(bytes_sent, flows_with_bytes),
                thresholds,
            ),
        )
    )
    return sort_descending(client_stats, "dns_queries", ["src_ip"])


def suspicious_inbound(
    events: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, k: int = 20
) -> DataFrame:
    """Return the top `k` external sources whose inbound OCSF event count exceeds the threshold."""
    inbound = (
        flatten_events(events)
        .filter(F.col("direction") == "Inbound")
        .withColumnRenamed("src_ip", "external_ip")
    )
    source_stats = inbound.groupBy("external_ip").agg(
        flow_count(events).alias("flow_count"),
        megabytes(F.sum("bytes_in")).alias("total_mb"),
        F.sum("packets_in").alias("total_packets"),
    )
    candidates = source_stats.filter(F.col("flow_count") > thresholds.inbound_flows)
    distinct_cols = {"internal_targets": "dst_ip", "unique_ports_hit": "dst_port"}
    report = with_distinct_counts(
        top_k(candidates, k, "flow_count", ["external_ip"]),
        inbound,
        "external_ip",
        **distinct_cols,
    ).select("external_ip", *distinct_cols, *source_stats.columns[1:])
    return top_k(report, k, "flow_count", ["external_ip"])


def flagged_addresses(
    flows: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return flagged sources and their `reasons`, evaluating all five rules in a single scan."""
    is_inbound = ~is_private("src_ip", "stream") & is_private("dst_ip", "stream")
    # Only the exfiltration rule needs conversations, so other flows are grouped by source and port.
    external_peer = F.when(is_outbound(), F.struct("dst_ip", "protocol_name"))
    partial_aggs = (
        flows.filter(is_present("src_ip"))
        .groupBy("src_ip", "dst_port", external_peer.alias("outside_peer"))
        .agg(
            F.count("*").alias("flows"),
            F.sum("in_bytes").alias("bytes"),
            F.count("in_bytes").alias("sized_flows"),
            F.count_if(is_inbound).alias("inbound_flows"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )

    def sum_dns_metric(metric: str) -> Column:
        return F.sum(F.when(has_dst_port(DNS_PORTS), F.col(metric)))

    mean_dns_bytes = F.try_divide(
        sum_dns_metric("bytes"), sum_dns_metric("sized_flows")
    )
    largest_upload = F.max(F.when(F.col("outside_peer").isNotNull(), F.col("bytes")))
    rules = {
        "dns_tunneling": mean_dns_bytes > thresholds.dns_tunnel_bytes,
        "dns_volume": sum_dns_metric("flows") > thresholds.dns_flows_high,
        "exfiltration": largest_upload > thresholds.exfiltration_bytes,
        "inbound": F.sum("inbound_flows") > thresholds.inbound_flows,
        "port_scan": F.count_distinct("dst_port") > thresholds.scan_ports,
    }
    reasons = F.concat_ws(
        ",", *(F.when(rules[reason], reason) for reason in sorted(rules))
    )
    return (
        partial_aggs.groupBy("src_ip")
        .agg(
            reasons.alias("reasons"),
            F.sum("flows").alias("flow_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("reasons") != "")
    )
