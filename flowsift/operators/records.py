"""Serialize and deserialize table rows as JSON records for forwarding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a compact JSON `record`.

    Nulls are omitted and timestamps are encoded as epoch microseconds.
    """
    encoded = df.withColumns(
        {name: F.unix_micros(name) for name in _time_columns(df.schema)}
    )
    return encoded.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("record")
    )


def from_json_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the output of `to_json_records` into rows with the given schema."""
    timestamp_cols = _time_columns(schema)
    json_schema = StructType(
        [
            (
                StructField(field.name, LongType())
                if field.name in timestamp_cols
                else field
            )
            for field in schema
        ]
    )
    parsed = records.select(F.from_json("record", json_schema).alias("row")).select(
        "row.*"
    )
    return parsed.withColumns(
        {name: F.timestamp_micros(name) for name in timestamp_cols}
    )


def _time_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, TimestampType)]
