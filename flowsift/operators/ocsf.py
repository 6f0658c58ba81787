"""Map flows to OCSF Network Activity events and build reports on them.

The nested schema (batch and streaming) and the flat schema of the mapping presets share one list
of fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.addresses import direction_sql
from flowsift.functions.numbers import gigabytes
from flowsift.functions.times import timestamp_or_now, utc_day
from flowsift.operators.mapping import Field, apply_mapping, nest_columns
from flowsift.operators.ranking import filter_top_k_candidates, sort_descending, top_k
from flowsift.operators.summaries import EVENT_LABELS, flow_count

# The OCSF 1.3.0 classification for observed traffic that requires no action.
OCSF_VERSION = "1.3.0"
TRAFFIC_CLASSIFICATION: list[Field] = [
    {"name": "activity_id", "literal": 6},
    {"name": "activity_name", "literal": "Traffic"},
    {"name": "category_uid", "literal": 4},
    {"name": "category_name", "literal": "Network Activity"},
    {"name": "class_uid", "literal": 4001},
    {"name": "class_name", "literal": "Network Activity"},
    {"name": "type_uid", "expr": "400106L"},
    {"name": "severity_id", "literal": 1},
    {"name": "severity", "literal": "Informational"},
    {"name": "status_id", "literal": 1},
    {"name": "status", "literal": "Success"},
]

# The flow columns serialized into a nested event's `raw_data`.
RAW_DATA_COLUMNS = (
    "src_ip dst_ip src_port dst_port protocol protocol_name in_bytes in_packets tcp_flags tos "
    "agent_host host"
).split()


@dataclass(frozen=True)
class Product:
    """The source product reported in each event's `metadata.product`."""

    name: str = "NetFlow"
    vendor: str = "Example"
    feature: str = "Flexible NetFlow"


DEFAULT_PRODUCT = Product()


def raw_data_sql(columns: Sequence[str]) -> str:
    """Return SQL that serializes `columns` as compact JSON, omitting nulls."""
    return f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'true'))"


def event_fields(product: Product, raw_columns: Sequence[str]) -> list[Field]:
    """Return the 32 leaf field mappings. Input flows need `protocol_num` and direction columns."""
    time_expr = "unix_millis(ingestion_time)"
    endpoint_fields = {"ip": "ip", "port": "port", "autonomous_system__number": "as"}
    return [
        *TRAFFIC_CLASSIFICATION,
        {"name": "time", "expr": time_expr},
        {"name": "duration", "from": "flow_duration_ms"},
        *(
            {"name": f"{side}_endpoint__{leaf}", "from": f"{side}_{suffix}"}
            for side in ("src", "dst")
            for leaf, suffix in endpoint_fields.items()
        ),
        {"name": "connection_info__protocol_num", "from": "protocol_num"},
        {"name": "connection_info__protocol_name", "expr": "lower(protocol_name)"},
        *(
            {"name": f"connection_info__{column}", "from": column}
            for column in ("direction_id", "direction", "tcp_flags")
        ),
        {"name": "traffic__bytes_in", "from": "in_bytes"},
        {"name": "traffic__packets_in", "from": "in_packets"},
        {"name": "metadata__version", "literal": OCSF_VERSION},
        {"name": "metadata__logged_time", "expr": time_expr},
        {"name": "metadata__product__name", "literal": product.name},
        {"name": "metadata__product__vendor_name", "literal": product.vendor},
        {"name": "metadata__product__feature__name", "literal": product.feature},
        {"name": "raw_data", "expr": raw_data_sql(raw_columns)},
    ]


def with_direction(flows: DataFrame, profile: str) -> DataFrame:
    """Add `direction_id` and `direction` using the given address profile."""
    return flows.withColumns(
        {name: F.expr(sql) for name, sql in direction_sql(profile).items()}
    )


def to_ocsf(
    flows: DataFrame,
    profile: str = "batch",
    run_time: datetime | None = None,
    product: Product = DEFAULT_PRODUCT,
) -> DataFrame:
    """Map each flow to a nested event. Null timestamps fall back to `run_time` (default: now)."""
    prepared = with_direction(flows, profile).withColumns(
        {
            "protocol_num": F.col("protocol"),
            "ingestion_time": F.coalesce("ingestion_time", timestamp_or_now(run_time)),
        }
    )
    return nest_columns(
        apply_mapping(prepared, event_fields(product, RAW_DATA_COLUMNS))
    )


def event_time() -> Column:
    """Convert an event's `time` from epoch milliseconds to a timestamp."""
    return F.timestamp_millis("time")


def flatten_events(events: DataFrame, *leading_exprs: str) -> DataFrame:
    """Select `leading_exprs`, followed by the nested fields used for analysis as flat columns."""
    return events.selectExpr(
        *leading_exprs,
        "src_endpoint.ip AS src_ip",
        "src_endpoint.port AS src_port",
        "dst_endpoint.ip AS dst_ip",
        "dst_endpoint.port AS dst_port",
        "connection_info.protocol_name AS protocol",
        "connection_info.direction",
        "traffic.*",
        "metadata.product.vendor_name AS vendor",
        *{"merged"}.intersection(events.columns),
    )


def largest_ocsf_events(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` events by bytes transferred."""
    return top_k(
        flatten_events(filter_top_k_candidates(events, k, "traffic.bytes_in"), "time"),
        k,
        "bytes_in",
    )


def latest_ocsf_events(events: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` most recent events."""
    leading_exprs = (
        "timestamp_millis(time) AS event_time",
        "activity_name",
        "severity",
        "status",
    )
    return top_k(
        flatten_events(filter_top_k_candidates(events, k, "time"), *leading_exprs),
        k,
        "event_time",
    )


def largest_gold_events(gold: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` flat events by bytes transferred, without `raw_data`."""
    return top_k(
        filter_top_k_candidates(gold, k, "traffic__bytes_in").drop("raw_data"),
        k,
        "traffic__bytes_in",
    )


def _aggregate_events(events: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count events and sum bytes and packets, grouped by `flatten_events` columns or `time`."""
    return (
        flatten_events(events, "time")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("flow_count"),
            F.sum("bytes_in").alias("total_bytes"),
            F.sum("packets_in").alias("total_packets"),
        )
    )


def direction_breakdown(events: DataFrame) -> DataFrame:
    """Return event, byte and packet totals per direction, sorted by bytes descending."""
    return sort_descending(_aggregate_events(events, "direction"), "total_bytes")


def daily_direction_totals(events: DataFrame) -> DataFrame:
    """Return event, byte and packet totals per UTC day, direction and protocol."""
    return _aggregate_events(
        events, utc_day(event_time()).alias("day"), "direction", "protocol"
    )


def direction_by_protocol(events: DataFrame) -> DataFrame:
    """Return volume and distinct IP counts per direction and protocol, highest volume first."""
    grouped = flatten_events(events).groupBy("direction", "protocol")
    totals = grouped.agg(
        flow_count(events).alias("flow_count"),
        gigabytes(F.sum("bytes_in")).alias("total_gb"),
        F.sum("packets_in").alias("total_packets"),
        F.count_distinct("src_ip").alias("unique_src_ips"),
        F.count_distinct("dst_ip").alias("unique_dst_ips"),
    )
    return sort_descending(totals, "total_gb", ["direction", "protocol"])


def check_mapping_consistency(events: DataFrame) -> DataFrame:
    """Count events per combination of constant labels. A consistent table yields a single row."""
    return sort_descending(
        events.groupBy(*EVENT_LABELS).agg(flow_count(events).alias("cnt")), "cnt"
    )
