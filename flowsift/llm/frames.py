"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsift.functions.evaluation import pushdown_barrier

Columns = Mapping[str, Any]

# Vectorised text processing needs tens of bytes of working memory per byte of a chunk.
CHUNK_SIZE = 1 << 19
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BROADCAST_BYTES = 48 << 20


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same names."""
    temp_col = temp_column_name()
    struct_df = df.select("*", pushdown_barrier(struct).alias(temp_col))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from named lists, NumPy arrays or Arrow arrays."""

    def to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[f.name], f.type) for f in schema], schema=schema
    )


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield row slices of about `size` bytes (for text) or elements (for lists) each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    start = 0
    while start < len(values):
        max_offset = size + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and Spark's default suits short rows rather than
    whole documents. There is no per-operator setting. The limit does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns that `compute` derives from Arrow arrays of `inputs`, without a shuffle.

    Only `inputs` are sent to Python, where they are chunked by the size of the first input. All
    rows are preserved, and existing columns with the output names are replaced.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for chunk in iter_chunk_slices(arrays[0], chunk_size):
                yield to_record_batch(
                    compute(*(a[chunk] for a in arrays)), output_schema
                ).to_struct_array()

    input_struct = F.struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    return expand_struct(
        df, F.arrow_udf(process_batches, StructType.fromDDL(schema))(input_struct)
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if its estimated size is small enough."""
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= _MAX_BROADCAST_BYTES else df


def find_frequency_cutoff(counts: DataFrame, count: Column, max_rows: int) -> int:
    """Return the smallest power of two such that at most `max_rows` rows have `count` >= it."""
    histogram = counts.groupBy(F.length(F.bin(count)).alias("digits")).count().collect()
    cumulative_rows = 0
    for bit_length, n_rows in sorted(histogram, reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return 1 << bit_length
    return 1
