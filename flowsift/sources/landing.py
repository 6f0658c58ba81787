"""Read and write collector payloads in the landing zone as plain or gzipped (`.gz`) files.

Two input layouts are supported:

* `envelopes`: JSON Lines with one payload per line, containing `payload_id`, `received_at`,
  `content_encoding` and the `body` as a string. Preferred, as it avoids one file per payload.
* `bodies`: one payload body per file, with the modification time used as `received_at`. Spark
  skips zero-byte files, so empty payloads are not quarantined.

Both layouts support multiline bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from flowsift.schemas import PAYLOADS

LAYOUTS = ("envelopes", "bodies")


def read_payloads(
    spark: SparkSession, landing_dir: str, layout: str = "envelopes"
) -> DataFrame:
    """Read all payloads from a landing directory."""
    return _load_payloads(spark.read, landing_dir, layout)


def stream_payloads(
    spark: SparkSession,
    landing_dir: str,
    layout: str = "envelopes",
    **options: str | int,
) -> DataFrame:
    """Stream payloads from a landing directory, passing `options` to Spark's file source."""
    return _load_payloads(spark.readStream.options(**options), landing_dir, layout)


def compute_delivery_id(spark: SparkSession, path: str) -> str:
    """Hash file paths, sizes and modification times into an ID without opening the files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return files_df.agg(
        F.concat_ws("-", F.lit("delivery"), F.count("*"), digest)
    ).first()[0]


def write_payloads(payloads: DataFrame, landing_dir: str) -> None:
    """Append payloads to a landing directory as envelopes, gzipping those received as gzip."""
    is_gzipped = F.col("content_encoding").eqNullSafe("gzip")
    for compression, condition in (("gzip", is_gzipped), ("none", ~is_gzipped)):
        payloads.filter(condition).select(*PAYLOADS.names).write.json(
            landing_dir,
            mode="append",
            compression=compression,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )


def _load_payloads(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, layout: str
) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(f"unknown landing layout {layout!r}; choose from {LAYOUTS}")
    reader = reader.option("recursiveFileLookup", "true")
    if layout == "bodies":
        path = F.col("_metadata.file_path")
        return reader.text(landing_dir, wholetext=True).select(
            F.xxhash64(path).alias("payload_id"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.when(path.endswith(".gz"), "gzip").alias("content_encoding"),
            F.col("value").alias("body"),
        )
    # Fall back to a corrupt record's raw text as its body so that ingestion quarantines it.
    schema = StructType([*PAYLOADS.fields, StructField("damaged", StringType())])
    envelopes = reader.schema(schema).json(
        landing_dir, columnNameOfCorruptRecord="damaged"
    )
    return envelopes.withColumn("body", F.coalesce("body", "damaged", F.lit(""))).drop(
        "damaged"
    )
