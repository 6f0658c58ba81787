"""Parse collector payloads into individual metrics of any telemetry type.

A metric is a JSON object with two schemaless maps, `tags` and `fields`. It stays a variant until
table columns are extracted from it, so new keys and unexpected values never break a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions import json_values as J
from flowsift.functions.times import format_iso_millis

DEFAULT_TAGS = {"collector": "agent", "environment": "demo"}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each body once, returning one row per metric and one per invalid JSON payload.

    Metrics come from the body's `metrics` array, falling back to a top-level array and then to the
    body itself. An invalid payload has a null `metric` and `metric_no`, and keeps its raw text in
    `invalid_body`.
    """
    J.allow_duplicate_json_keys(payloads.sparkSession)

    def get_metrics_array(document: Column) -> Column:
        return F.coalesce(
            F.try_variant_get(document, "$.metrics", "array<variant>"),
            F.try_variant_get(document, "$", "array<variant>"),
            F.array(document),
        )

    is_parsed = F.col("metric").isNotNull()
    return (
        payloads.withColumn("document", J.parse_strict("body"))
        .withColumn("invalid_body", F.when(F.col("document").isNull(), F.col("body")))
        .select(
            "*",
            F.posexplode(get_metrics_array(F.col("document"))).alias("place", "metric"),
        )
        .select(
            "payload_id",
            F.when(is_parsed, F.col("place")).alias("metric_no"),
            "received_at",
            "metric",
            "invalid_body",
        )
    )


def extract_metrics(payloads: DataFrame) -> DataFrame:
    """Return `payload_id`, `metric_no`, `received_at` and `metric` for each parsed metric."""
    return (
        parse_payloads(payloads)
        .filter(F.col("metric").isNotNull())
        .drop("invalid_body")
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads whose body is empty or is not exactly one JSON value."""
    J.allow_duplicate_json_keys(payloads.sparkSession)
    return payloads.filter(J.parse_strict("body").isNull())


def enrich_metrics(
    metrics: DataFrame, tags: Mapping[str, str] = DEFAULT_TAGS
) -> DataFrame:
    """Fill in missing tags from `tags` and set the `ingestion_time` field from `received_at`.

    A tag that is JSON null counts as missing. Metrics that are not objects are dropped.
    """
    defaults = F.create_map(*(F.lit(text) for entry in tags.items() for text in entry))
    defaults = defaults.cast("map<string,string>").cast("map<string,variant>")

    def coalesce_tag(_: Column, existing: Column, default: Column) -> Column:
        return F.coalesce(
            F.when(~F.is_variant_null(existing), existing), default, existing
        )

    merged_tags = F.map_zip_with(
        J.get_variant_map("metric", "$.tags"), defaults, coalesce_tag
    )
    merged_fields = _upsert_map_entries(
        J.get_variant_map("metric", "$.fields"),
        ingestion_time=format_iso_millis("received_at").cast("variant"),
    )
    enriched = _upsert_map_entries(
        J.get_variant_map("metric"),
        tags=F.to_variant_object(merged_tags),
        fields=F.to_variant_object(merged_fields),
    )
    is_object = F.try_variant_get("metric", "$", "struct<name:variant>").isNotNull()
    return metrics.filter(is_object).withColumn("metric", F.to_variant_object(enriched))


def _upsert_map_entries(map_col: Column, **updates: Column) -> Column:
    update_map = F.create_map(
        *(F.lit(item) for entry in updates.items() for item in entry)
    )
    return F.map_concat(
        F.map_filter(map_col, lambda key, _: ~key.isin(*updates)), update_map
    )


def describe_metrics(metrics: DataFrame) -> DataFrame:
    """Return each metric's telemetry type, static tags, ingestion time and key counts."""
    tag_names = ("telemetry_type", *DEFAULT_TAGS)
    return metrics.select(
        "payload_id",
        "metric_no",
        *(
            J.get_string_strict("metric", f"$.tags.{name}").alias(name)
            for name in tag_names
        ),
        J.get_string_strict("metric", "$.fields.ingestion_time").alias(
            "ingestion_time"
        ),
        F.size(J.get_variant_map("metric", "$.tags")).alias("tag_count"),
        F.size(J.get_variant_map("metric", "$.fields")).alias("field_count"),
    )


def metric_schema_drift(metrics: DataFrame) -> DataFrame:
    """Report the keys and JSON types of each telemetry type, with first and last seen times.

    `mixed` flags a key that was seen with more than one non-null type.
    """
    sections = F.array(
        *(
            F.struct(
                F.lit(name).alias("section"),
                J.get_variant_map("metric", f"$.{name}").alias("keys"),
            )
            for name in ("tags", "fields")
        )
    )
    group_cols = ("telemetry_type", "section", "key_name")
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy(*group_cols)
    )
    return (
        metrics.withColumn(
            "telemetry_type", J.get_string_strict("metric", "$.tags.telemetry_type")
        )
        .select("telemetry_type", "received_at", F.inline(sections))
        .select("*", F.explode("keys").alias("key_name", "value"))
        .withColumn("spark_type", F.schema_of_variant("value"))
        .groupBy(*group_cols, J.json_type(F.col("spark_type")).alias("json_type"))
        .agg(
            F.count("*").alias("metric_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("mixed", type_count > 1)
    )
