"""JSON Lines exports for archiving and downstream tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.operators import metrics
from flowsift.operators.detections import flagged_addresses
from flowsift.operators.records import to_json_records
from flowsift.thresholds import DEFAULT_THRESHOLDS, Thresholds


def archive_metrics(
    payloads: DataFrame,
    archive_dir: str,
    tags: Mapping[str, str] = metrics.DEFAULT_TAGS,
    metrics_per_file: int = 100_000,
) -> None:
    """Enrich metrics and append them to an archive, at most `metrics_per_file` lines per file.

    Each line holds `payload_id`, `metric_no` and one nested `metric`, so the metric's keys cannot
    collide with the two lineage fields.
    """
    enriched = metrics.enrich_metrics(metrics.extract_metrics(payloads), tags)
    lines = to_json_records(enriched.select("payload_id", "metric_no", "metric"))
    lines.write.mode("append").option("maxRecordsPerFile", metrics_per_file).text(
        archive_dir
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the metrics written by `archive_metrics`."""
    lines = spark.read.text(archive_dir).select(F.parse_json("value").alias("line"))
    return lines.select(
        F.variant_get("line", "$.payload_id", "bigint").alias("payload_id"),
        F.variant_get("line", "$.metric_no", "int").alias("metric_no"),
        F.variant_get("line", "$.metric", "variant").alias("metric"),
    )


def export_records(
    df: DataFrame,
    output_dir: str,
    compression: str = "gzip",
    records_per_file: int = 1_000_000,
) -> DataFrame:
    """Append rows to `output_dir` as JSON Lines and return all records in that directory.

    Every line repeats the column names, so the files are compressed unless `compression` is
    'none'. Gzip files are not splittable, so the number of records per file is capped.
    """
    writer = to_json_records(df).write.mode("append")
    writer.option("maxRecordsPerFile", records_per_file).text(output_dir, compression)
    return df.sparkSession.read.text(output_dir).toDF("record")


def export_flagged_addresses(
    flows: DataFrame, output_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Overwrite `<output_dir>/flagged_ips` with the currently flagged IPs and return the feed."""
    feed = flagged_addresses(flows, thresholds)
    path = f"{output_dir}/flagged_ips"
    feed.write.json(
        path, mode="overwrite", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )
    return flows.sparkSession.read.schema(feed.schema).json(path)
