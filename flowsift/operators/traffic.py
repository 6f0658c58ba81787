"""Network traffic reports by hour, host, protocol, service, interface and subnet."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.functions.addresses import (
    PRIVATE_PREFIXES,
    ip_type,
    is_ipv4,
    is_present,
    is_private,
)
from flowsift.functions.numbers import floor_div, gigabytes, megabytes, rounded_ratio
from flowsift.functions.services import LAST_SERVICE_PORT, is_service_port, service_name
from flowsift.operators.ocsf import with_direction
from flowsift.operators.ranking import sort_descending, top_k, with_distinct_counts
from flowsift.operators.sequences import nearest_rank
from flowsift.operators.summaries import flow_count
from flowsift.schemas import CONVERSATION_KEY


def enrich_flows(flows: DataFrame, profile: str = "rfc1918") -> DataFrame:
    """Add source and destination IP types, traffic direction and service name."""
    return with_direction(flows, profile).withColumns(
        {
            "src_type": ip_type("src_ip", profile),
            "dst_type": ip_type("dst_ip", profile),
            "service_name": service_name(F.col("dst_port")),
        }
    )


def aggregate_by_hour(flows: DataFrame) -> DataFrame:
    """Compute all hourly metrics; Spark prunes unused ones. Null timestamps give a null `hour`."""
    return (
        flows.groupBy(times.truncate("ingestion_time", times.HOUR).alias("hour"))
        .agg(
            F.count("*").alias("flow_count"),
            gigabytes(F.sum("in_bytes")).alias("total_gb"),
            F.sum("in_packets").alias("total_packets"),
            F.count_distinct("src_ip").alias("unique_src_ips"),
            F.count_distinct("dst_ip").alias("unique_dst_ips"),
            F.count_distinct("dst_port").alias("unique_dst_ports"),
        )
        .withColumn("hour", times.format_hour("hour"))
    )


def hourly_traffic(flows: DataFrame) -> DataFrame:
    """Return the flow count, volume and distinct IP counts for each hour."""
    return traffic_trend(aggregate_by_hour(flows))


def traffic_trend(hourly_metrics: DataFrame) -> DataFrame:
    """Build the `hourly_traffic` report from the output of `aggregate_by_hour`."""
    return hourly_metrics.drop("unique_dst_ports").orderBy("hour")


def protocol_distribution(flows: DataFrame) -> DataFrame:
    """Return traffic totals and percentage of all flows per protocol name, as stored."""
    total_flows = flows.agg(flow_count(flows)).scalar()
    totals = flows.groupBy("protocol_name").agg(
        flow_count(flows).alias("flow_count"),
        gigabytes(F.sum("in_bytes")).alias("total_gb"),
        F.sum("in_packets").alias("total_packets"),
    )
    pct = rounded_ratio(100 * F.col("flow_count"), total_flows, 1)
    return sort_descending(
        totals.withColumn("pct_of_flows", pct), "flow_count", ["protocol_name"]
    )


def top_sources(flows: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` source IPs by volume, with distinct destination and port counts."""
    return _top_addresses(
        flows, "src_ip", k, unique_destinations="dst_ip", unique_dst_ports="dst_port"
    )


def top_destinations(flows: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` destination IPs by volume, with distinct source counts."""
    return _top_addresses(flows, "dst_ip", k, unique_sources="src_ip")


def _top_addresses(
    flows: DataFrame, ip_col: str, k: int, **distinct_cols: str
) -> DataFrame:
    totals = flows.groupBy(ip_col).agg(
        ip_type(ip_col).alias("ip_type"),
        flow_count(flows).alias("flow_count"),
        megabytes(F.sum("in_bytes")).alias("total_mb"),
    )
    top_ips = top_k(totals, k, "total_mb", [ip_col])
    return top_k(
        with_distinct_counts(top_ips, flows, ip_col, **distinct_cols),
        k,
        "total_mb",
        [ip_col],
    )


def top_services(flows: DataFrame, k: int = 25) -> DataFrame:
    """Return the top `k` destination port and protocol pairs by flow count."""
    keys = ("dst_port", "protocol_name")
    totals = flows.groupBy(*keys).agg(
        flow_count(flows).alias("flow_count"),
        megabytes(F.sum("in_bytes")).alias("total_mb"),
        F.sum("in_packets").alias("total_packets"),
    )
    name = service_name(F.col("dst_port")).alias("service_name")
    return top_k(totals, k, "flow_count", keys).select(
        "dst_port", name, *totals.columns[1:]
    )


def top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` conversations by total bytes over all time."""
    totals = flows.groupBy(*CONVERSATION_KEY).agg(
        F.sum("in_bytes").alias("total_bytes")
    )
    return top_k(totals, k, "total_bytes")


def service_reply_rates(flows: DataFrame) -> DataFrame:
    """Compute the connection reply rate of each internal service, including unresponsive ones.

    A reply is a separate flow in the opposite direction. Swapping its endpoints gives the request
    and the reply the same grouping key, which avoids a self-join.
    """

    def normalize_flow(server: str, client: str, is_reply: bool) -> Column:
        is_service = is_private(f"{server}_ip") & is_service_port(f"{server}_port")
        is_client = is_present(f"{client}_ip") & (
            F.col(f"{client}_port") > LAST_SERVICE_PORT
        )
        cols = (
            F.col(f"{side}_{field}")
            for side in (server, client)
            for field in ("ip", "port")
        )
        fields = (col.alias(name) for col, name in zip(cols, connection_key))
        return F.when(
            is_service & is_client, F.struct(*fields, F.lit(is_reply).alias("is_reply"))
        )

    connection_key = ("server_ip", "server_port", "client_ip", "client_port")
    normalized = F.coalesce(
        normalize_flow("dst", "src", False), normalize_flow("src", "dst", True)
    )
    return (
        flows.select(normalized.alias("half"), "protocol")
        .filter(F.col("half").isNotNull())
        .select("half.*", "protocol")
        .groupBy(*connection_key, "protocol")
        .agg(
            F.bool_or("is_reply").alias("replied"),
            F.bool_or(~F.col("is_reply")).alias("asked"),
        )
        .filter("asked")
        .groupBy("server_ip", "server_port", "protocol")
        .agg(F.count("*").alias("connections"), F.count_if("replied").alias("answered"))
        .withColumn("reply_rate", F.col("answered") / F.col("connections"))
    )


def interface_capacity(
    flows: DataFrame,
    interval: timedelta = timedelta(minutes=5),
    max_flow_duration: timedelta = times.HOUR,
) -> DataFrame:
    """Compute peak and p95 egress bit rates per router interface, excluding idle intervals.

    A flow's bytes are prorated over its duration. Flows longer than `max_flow_duration` indicate a
    clock error and are dropped, as are flows with a negative byte count or duration.
    """
    interval_ms = times.to_millis(interval)
    start = F.col("flow_start_ms")
    end = F.col("flow_end_ms")
    interval_id = F.col("interval")
    valid_flows = flows.filter(
        is_present("agent_host")
        & F.col("output_snmp").isNotNull()
        & (F.col("in_bytes") >= 0)
        & F.try_subtract(end, start).between(0, times.to_millis(max_flow_duration))
    )
    # Offsets are relative to the start of the flow's first interval.
    start_offset = F.pmod(start, F.lit(interval_ms))
    end_offset = start_offset + (end - start)
    step = F.col("step")
    overlap = F.least(end_offset, (step + 1) * interval_ms) - F.greatest(
        start_offset, step * interval_ms
    )
    fraction = F.when(end == start, 1.0).otherwise(overlap / (end - start))
    steps = F.sequence(
        F.lit(0), floor_div(F.greatest(end_offset - 1, start_offset), interval_ms)
    )

    interface_key = ("agent_host", "output_snmp")
    rates = (
        valid_flows.withColumn("step", F.explode(steps))
        .groupBy(
            *interface_key, (floor_div(start, interval_ms) + step).alias("interval")
        )
        .agg(
            (F.sum(F.col("in_bytes") * fraction) * 8 / interval.total_seconds()).alias(
                "rate"
            ),
            F.sum(F.when(step == 0, F.col("in_bytes"))).alias("bytes_begun"),
        )
    )
    # Each window partition has at most one row per interval, regardless of traffic volume.
    window = Window.partitionBy(*interface_key)
    is_p95 = F.row_number().over(window.orderBy("rate", interval_id)) == nearest_rank(
        F.count("*").over(window), 95
    )
    return (
        rates.withColumn("p95", F.when(is_p95, F.col("rate")))
        .groupBy(*interface_key)
        .agg(
            F.count("*").alias("busy_intervals"),
            F.sum("bytes_begun").alias("total_bytes"),
            F.max("rate").alias("peak_bps"),
            F.max("p95").alias("p95_bps"),
        )
    )


def subnet_rollup(flows: DataFrame) -> DataFrame:
    """Roll up traffic by /24, /16, /8 and /0 source subnet, grouping non-IPv4 sources as 'other'.

    Flows are aggregated by source, and deduplicated by /24 and destination, before being exploded
    to one row per prefix length.
    """
    network = F.when(is_ipv4("src_ip"), F.substring_index("src_ip", ".", 3)).alias(
        "network"
    )

    def to_cidr(octets: int) -> Column:
        prefix = [F.substring_index("network", ".", octets)] if octets else []
        zeros = ".".join(["0"] * (4 - octets))
        return F.concat_ws(".", *prefix, F.lit(f"{zeros}/{8 * octets}"))

    cidrs = F.array(*map(to_cidr, (3, 2, 1, 0)))
    subnet = F.explode(
        F.when(F.col("network").isNull(), F.lit(["other"])).otherwise(cidrs)
    )
    source_totals = (
        flows.groupBy("src_ip")
        .agg(network, F.count("*").alias("flows"), F.sum("in_bytes").alias("bytes"))
        .withColumn("subnet", subnet)
        .groupBy("subnet")
        .agg(
            F.sum("flows").alias("flow_count"),
            F.sum("bytes").alias("total_bytes"),
            F.count("src_ip").alias("unique_sources"),
        )
    )
    destination_counts = (
        flows.select(network, "dst_ip")
        .distinct()
        .withColumn("subnet", subnet)
        .groupBy("subnet")
        .agg(F.count_distinct("dst_ip").alias("unique_destinations"))
    )
    rollup = source_totals.join(destination_counts, "subnet")
    prefix_length = (
        F.substring_index("subnet", "/", -1).try_cast("int").alias("prefix_length")
    )
    return rollup.select("subnet", prefix_length, *rollup.columns[1:])


def audit_address_profiles(flows: DataFrame) -> DataFrame:
    """Classify each IP under every private address profile and flag disagreements."""
    endpoints = flows.selectExpr("stack(2, src_ip, true, dst_ip, false) AS (ip, sends)")
    addresses = (
        endpoints.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count_if("sends").alias("flows_from"),
            F.count_if(~F.col("sends")).alias("flows_to"),
        )
    )
    private_flags = {profile: is_private("ip", profile) for profile in PRIVATE_PREFIXES}
    return addresses.select(
        "ip",
        *(flag.alias(f"private_{profile}") for profile, flag in private_flags.items()),
        ip_type("ip").alias("ip_type"),
        (F.least(*private_flags.values()) != F.greatest(*private_flags.values())).alias(
            "disputed"
        ),
        "flows_from",
        "flows_to",
    )
