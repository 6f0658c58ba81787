"""Strict parsing of untrusted JSON using Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.evaluation import evaluate_once


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys, keeping the last value.

    By default Spark rejects the entire document, and there is no per-expression option.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_strict(json_col: str) -> Column:
    """Parse a column as a variant, returning null unless it holds exactly one JSON value.

    Spark's parser ignores any content after the first value. To detect this, the input is wrapped
    in an array with its own hash appended as a sentinel. The sentinel is only parsed as the second
    element if the entire input was consumed as a single value.
    """
    sentinel = F.xxhash64(json_col)
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, get_variant(pair, "$[0]"))

    return evaluate_once(F.try_parse_json(wrapped_json), unwrap)


def get_variant(value: Column | str, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def get_variant_map(value: Column | str, path: str = "$") -> Column:
    """Return the object at a JSON path as a map of variants; empty if there is no object."""
    map_type = "map<string,variant>"
    return F.coalesce(
        F.try_variant_get(value, path, map_type), F.create_map().cast(map_type)
    )


def as_text(value: Column | str, path: str) -> Column:
    """Return the string at a JSON path (other types as compact JSON); null if missing or JSON null."""
    return F.try_variant_get(value, path, "string")


def get_string_strict(value: Column | str, path: str) -> Column:
    """Return the string at a JSON path, or null for any other type."""
    return F.when(get_variant_type(value, path) == "STRING", as_text(value, path))


def as_integer(value: Column | str, path: str, sql_type: str) -> Column:
    """Extract an integer from a JSON number (truncated) or an optionally signed string of digits.

    Returns null for any other value, or one that overflows `sql_type`. A plain cast would also
    accept booleans and padded strings, and would clamp the double 2^63 to the maximum bigint.
    """
    is_numeric = as_text(value, path).rlike(r"\A(?!9\.223372036854776E18)[-+.0-9E]+\z")
    return F.when(is_numeric, F.try_variant_get(value, path, sql_type))


def get_variant_type(value: Column | str, path: str) -> Column:
    """Return the Spark type name at a JSON path, such as STRING, BIGINT, or VOID for JSON null."""
    return F.schema_of_variant(get_variant(value, path))


def json_type(spark_type: Column) -> Column:
    """Map a type reported by `schema_of_variant` to its JSON type name."""
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
