"""Route each metric to its destination table and cast it to that table's schema.

`route_metrics` does all the work in one pass without a shuffle. The other functions select from
its result, which a job can cache or persist so that every body is parsed only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import json_values as J
from flowsift.functions import times
from flowsift.functions.evaluation import pushdown_barrier
from flowsift.functions.services import protocol_number
from flowsift.operators.metrics import parse_payloads
from flowsift.operators.sequences import running_totals
from flowsift.schemas import RAW_TABLES

# The target table for each `telemetry_type`, and the destinations for rejected or unrouted rows.
TABLE_BY_TYPE = {
    "netflow": "netflow_v9",
    "syslog": "event_logs",
    "snmp_trap": "snmp_traps",
}
INVALID_JSON = "invalid_json"
BAD_VALUE = "bad_value"
UNROUTED = "unrouted"

# Type-checked fields in validation order. Only the first invalid field is reported.
TYPED_FIELDS = {
    "netflow": {
        "src_port": "int",
        "dst_port": "int",
        "in_bytes": "bigint",
        "in_packets": "bigint",
        "protocol": "string",
    },
    "syslog": {"severity_code": "int", "facility_code": "int"},
}


def route_metrics(payloads: DataFrame, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Return one row per metric or unparseable payload, with exactly one `destination`.

    A row routed to one of `tables` holds its typed columns in the struct named after that table.
    A rejected row keeps its `original_text`. An invalid value rejects only its own metric, not the
    rest of the payload.
    """
    telemetry_type = F.col("telemetry_type")
    destination = F.col("destination")
    invalid_fields = (
        F.when(telemetry_type == name, _first_invalid_field(fields))
        for name, fields in TYPED_FIELDS.items()
    )
    destination_expr = F.coalesce(
        F.when(F.col("metric").isNull(), INVALID_JSON),
        F.when(F.col("bad_field").isNotNull(), BAD_VALUE),
        *(
            F.when(telemetry_type == name, table)
            for name, table in TABLE_BY_TYPE.items()
        ),
        F.lit(UNROUTED),
    )
    rejected_text = F.coalesce(
        "invalid_body", F.when(destination == BAD_VALUE, F.to_json("metric"))
    )
    struct_builders = {
        "netflow_v9": _build_flow_struct,
        "event_logs": _build_log_struct,
        "snmp_traps": _build_trap_struct,
    }
    return (
        parse_payloads(payloads)
        .withColumn(
            "telemetry_type",
            pushdown_barrier(J.as_text("metric", "$.tags.telemetry_type")),
        )
        .withColumn("bad_field", pushdown_barrier(F.coalesce(*invalid_fields)))
        .withColumn("destination", destination_expr)
        .select(
            "payload_id",
            "metric_no",
            "received_at",
            "telemetry_type",
            "destination",
            "bad_field",
            rejected_text.alias("original_text"),
            *(
                F.when(destination == table, struct_builders[table]()).alias(table)
                for table in tables
            ),
        )
    )


def select_table_rows(routed: DataFrame, table: str, *leading_cols: str) -> DataFrame:
    """Select the typed rows routed to `table`, with any `leading_cols` of `routed` first."""
    return routed.filter(F.col("destination") == table).select(
        *leading_cols, f"{table}.*"
    )


def normalize_netflow(payloads: DataFrame) -> DataFrame:
    """Convert the NetFlow metrics in `payloads` to flow rows."""
    return _normalize(payloads, "netflow_v9")


def normalize_syslog(payloads: DataFrame) -> DataFrame:
    """Convert the syslog metrics in `payloads` to event log rows."""
    return _normalize(payloads, "event_logs")


def normalize_snmp_traps(payloads: DataFrame) -> DataFrame:
    """Convert the SNMP trap metrics in `payloads` to trap rows and add `varbind_count`."""
    traps = _normalize(payloads, "snmp_traps")
    insert_at = traps.columns.index("varbinds") + 1
    varbind_count = F.size(F.json_object_keys("varbinds")).alias("varbind_count")
    return traps.select(
        *traps.columns[:insert_at], varbind_count, *traps.columns[insert_at:]
    )


def ingest_rejects(routed: DataFrame) -> DataFrame:
    """Return rejected payloads and metrics with the rejection reason and original text."""
    return routed.filter(F.col("destination").isin(INVALID_JSON, BAD_VALUE)).select(
        "payload_id",
        "metric_no",
        "received_at",
        F.col("destination").alias("reason"),
        "telemetry_type",
        "bad_field",
        "original_text",
    )


def count_unrouted_metrics(routed: DataFrame) -> DataFrame:
    """Count metrics with no destination table, by day and telemetry type."""
    return (
        routed.filter(F.col("destination") == UNROUTED)
        .groupBy(times.utc_day("received_at").alias("day"), "telemetry_type")
        .agg(F.count("*").alias("records"))
    )


def ingest_counters(routed: DataFrame, *group_cols: Column) -> DataFrame:
    """Count metrics of a known type: `received`, `sent` to a table, and rejected as `errors`."""
    is_rejected = F.col("destination") == BAD_VALUE
    return (
        routed.filter(F.col("telemetry_type").isin(*TABLE_BY_TYPE))
        .groupBy(*group_cols)
        .agg(
            F.count_if(~is_rejected).alias("sent"),
            F.count_if(is_rejected).alias("errors"),
        )
        .withColumn("received", F.col("sent") + F.col("errors"))
    )


def ingest_stats(
    routed: DataFrame, interval: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Return the counters' running totals at the end of each interval in which metrics arrived."""
    counters = ingest_counters(
        routed, times.bucket_index("received_at", interval).alias("slot")
    )
    return running_totals(counters, "slot", ["sent", "errors"]).select(
        times.bucket_start(F.col("slot"), interval).alias("interval_start"),
        (F.col("sent") + F.col("errors")).alias("received"),
        "sent",
        "errors",
    )


def _normalize(payloads: DataFrame, table: str) -> DataFrame:
    return select_table_rows(
        route_metrics(payloads, [table]), table, "payload_id", "metric_no"
    )


def _parse_integer_field(name: str, sql_type: str) -> Column:
    if sql_type == "string":
        return J.get_string_strict("metric", f"$.fields.{name}")
    return J.as_integer("metric", f"$.fields.{name}", sql_type)


def _first_invalid_field(field_types: dict[str, str]) -> Column:
    def is_invalid(name: str) -> Column:
        has_value = J.as_text("metric", f"$.fields.{name}").isNotNull()
        return _parse_integer_field(name, field_types[name]).isNull() & has_value

    return F.coalesce(*(F.when(is_invalid(name), name) for name in field_types))


def _coalesce_text(*paths: str) -> Column:
    """Return the first non-null text value at `paths`, or an empty string."""
    return F.coalesce(*(J.as_text("metric", f"$.{path}") for path in paths), F.lit(""))


def _cast_validated_field(telemetry_type: str, field: str) -> Column:
    """Extract a field already validated by `_first_invalid_field`, so a plain cast is enough."""
    return F.try_variant_get(
        "metric", f"$.fields.{field}", TYPED_FIELDS[telemetry_type][field]
    )


def _build_struct(**columns: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in columns.items()))


def _build_flow_struct() -> Column:
    protocol_path = "$.fields.protocol_number"
    reported_protocol_num = F.when(
        J.get_variant_type("metric", protocol_path) == "BIGINT",
        F.try_variant_get("metric", protocol_path, "int"),
    )
    return _build_struct(
        src_ip=_coalesce_text("fields.src"),
        dst_ip=_coalesce_text("fields.dst"),
        src_port=_cast_validated_field("netflow", "src_port"),
        dst_port=_cast_validated_field("netflow", "dst_port"),
        protocol=protocol_number(
            _coalesce_text("fields.protocol"), reported_protocol_num
        ),
        protocol_name=_coalesce_text("fields.protocol"),
        in_bytes=_cast_validated_field("netflow", "in_bytes"),
        in_packets=_cast_validated_field("netflow", "in_packets"),
        agent_host=_coalesce_text("tags.source"),
        ingestion_time=F.col("received_at"),
        host=_coalesce_text("tags.host"),
    )


def _build_log_struct() -> Column:
    return _build_struct(
        severity=_cast_validated_field("syslog", "severity_code"),
        severity_name=_coalesce_text("fields.severity"),
        facility=_cast_validated_field("syslog", "facility_code"),
        facility_name=_coalesce_text("fields.facility"),
        hostname=_coalesce_text("tags.hostname", "fields.hostname"),
        app_name=_coalesce_text("fields.appname"),
        proc_id=_coalesce_text("fields.procid"),
        msg_id=_coalesce_text("fields.msgid"),
        message=_coalesce_text("fields.message"),
        ingestion_time=F.col("received_at"),
        host=_coalesce_text("tags.host"),
        source=_coalesce_text("tags.source"),
    )


def _build_trap_struct() -> Column:
    varbinds = F.map_filter(
        J.get_variant_map("metric", "$.fields"), lambda key, _: key != "ingestion_time"
    )
    return _build_struct(
        trap_oid=_coalesce_text("tags.oid", "fields.oid"),
        trap_name=_coalesce_text("tags.name", "fields.name"),
        trap_type=_coalesce_text("tags.type"),
        agent_address=_coalesce_text("tags.source"),
        community=_coalesce_text("tags.community"),
        version=_coalesce_text("tags.version"),
        varbinds=F.to_json(varbinds),
        ingestion_time=F.col("received_at"),
        host=_coalesce_text("tags.host"),
        source=_coalesce_text("tags.source"),
    )
