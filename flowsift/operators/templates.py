"""Template mining for free-text log messages.

Recognizable values (addresses, numbers, quoted text) are masked first, which reduces the logs to
distinct masked messages, called shapes. Other variable tokens, such as account names, cannot be
matched by regex and are inferred from the shapes: a position is variable if several shapes differ
only there, or if they share all their frequent tokens and have rare tokens at that position.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import times
from flowsift.sources.scratch import materialize

WILDCARD = "<*>"

# Patterns and their placeholders, applied in this order.
MASKS = (
    (r'"[^"]*+"', "<text>"),
    (r"\[[^\[\]]*+\]", "[<text>]"),
    (r"\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b", "<ip>"),
    (r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])", "<hex>"),
    (
        r"(?i)\b(?:0x[0-9a-f]++|(?=[0-9]*+[a-f])(?=[a-f]*+[0-9])[0-9a-f]{8,}+)\b",
        "<hex>",
    ),
    (r"(?:(?<!\S)-)?[0-9]++(?:\.[0-9]++)*+", "<num>"),
    (r"\s++", " "),
    # Collapse repeated tokens so that lists of different lengths share one template.
    (r"(?<!\S)(\S++)(?: \1(?!\S)){2,}+", "$1 ..."),
)


def mask_message(message: Column) -> Column:
    """Mask recognizable values in a message and normalize its whitespace."""
    for pattern, placeholder in MASKS:
        message = F.regexp_replace(message, pattern, placeholder)
    return F.trim(message)


def learn_templates(shapes: DataFrame, min_variants: int = 4) -> DataFrame:
    """Infer a `template` for each distinct `shape`, requiring `min_variants` shapes per wildcard.

    A set of tokens is hashed as the XOR of their hashes, so the cost is linear in the number of
    tokens and no pairwise comparison of shapes is needed.
    """
    drafts = materialize(
        _apply_wildcards(shapes, _find_single_variable_tokens, min_variants).toDF(
            "shape", "draft"
        )
    )
    distinct_drafts = drafts.select(F.col("draft").alias("shape")).distinct()
    templates = _apply_wildcards(
        distinct_drafts, _find_multi_variable_tokens, min_variants
    ).toDF("draft", "template")
    return drafts.join(templates, "draft").select("shape", "template")


def _find_single_variable_tokens(words: DataFrame, min_variants: int) -> DataFrame:
    """Find tokens that are the only difference between at least `min_variants` shapes."""
    contexts = words.withColumn("context", F.col("all_words").bitwiseXOR(F.col("word")))
    return _join_large_groups(contexts, ["context", "place"], min_variants, "left_semi")


def _find_multi_variable_tokens(words: DataFrame, min_variants: int) -> DataFrame:
    """Find rare tokens in shapes where at least half the tokens are frequent.

    At least `min_variants` shapes must share the same frequent tokens.
    """
    rare_tokens = _join_large_groups(
        words, ["word", "length"], min_variants, "left_anti"
    )
    candidates = (
        rare_tokens.groupBy("shape_id", "length", "all_words")
        .agg(
            F.collect_list("place").alias("places"),
            F.bit_xor("word").alias("rare_words"),
        )
        .filter(2 * F.size("places") <= F.col("length"))
        .withColumn("skeleton", F.col("all_words").bitwiseXOR(F.col("rare_words")))
    )
    matched = _join_large_groups(
        candidates, ["skeleton", "length"], min_variants, "left_semi"
    )
    return matched.select("shape_id", F.explode("places").alias("place"))


def _join_large_groups(
    df: DataFrame, keys: list[str], min_size: int, how: str
) -> DataFrame:
    large_groups = df.groupBy(*keys).count().filter(F.col("count") >= min_size)
    return df.join(large_groups.hint("rebalance"), keys, how)


def _apply_wildcards(
    shapes: DataFrame,
    find_variables: Callable[[DataFrame, int], DataFrame],
    min_variants: int,
) -> DataFrame:
    """Pair each `shape` with a copy where tokens selected by `find_variables` are wildcards."""
    tokens = F.split("shape", " ")
    hashes = F.transform(tokens, lambda token, position: F.xxhash64(position, token))
    combined_hash = F.aggregate(
        "hashes", F.lit(0).cast("long"), lambda acc, h: acc.bitwiseXOR(h)
    )
    shapes_with_id = shapes.withColumn("shape_id", F.unhex(F.sha2("shape", 256)))
    exploded_tokens = (
        shapes_with_id.withColumn("hashes", hashes)
        .withColumns({"all_words": combined_hash, "length": F.size("hashes")})
        .select(
            "shape_id",
            "length",
            "all_words",
            F.posexplode("hashes").alias("place", "word"),
        )
    )
    variable_positions = (
        find_variables(exploded_tokens, min_variants)
        .groupBy("shape_id")
        .agg(F.collect_list("place").alias("variable"))
    )

    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("variable", position), WILDCARD).otherwise(token)

    # An all-wildcard template carries no information, so fall back to the original shape.
    has_constant_token = F.size("variable") < F.size(tokens)
    template = F.when(
        has_constant_token, F.array_join(F.transform(tokens, mask_token), " ")
    )
    return shapes_with_id.join(variable_positions, "shape_id", "left").select(
        "shape", F.coalesce(template, "shape")
    )


def syslog_templates(
    logs: DataFrame,
    min_variants: int = 4,
    rare_share: float = 0.005,
    new_within: timedelta = times.DAY,
) -> DataFrame:
    """Return message counts and anomaly flags per template and device.

    `is_rare`: the template accounts for less than `rare_share` of all messages.
    `is_new`: the template first appeared less than `new_within` before the latest log message.
    `is_new_for_device`: like `is_new`, but based on its first appearance on this device.
    """
    by_shape = materialize(
        logs.filter(F.col("message").isNotNull())
        .groupBy(
            mask_message(F.col("message")).alias("shape"),
            F.col("source").alias("device"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("severity").alias("worst_severity"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )
    templates = learn_templates(by_shape.select("shape").distinct(), min_variants)
    by_device = materialize(
        by_shape.join(templates, "shape")
        .groupBy("template", "device")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("worst_severity").alias("worst_severity"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    total, latest_micros = by_device.agg(
        F.sum("messages"), F.max(F.unix_micros("last_seen"))
    ).first()

    def is_new(first_seen: Column) -> Column:
        age = F.lit(latest_micros) - F.unix_micros(first_seen)
        return F.coalesce(age < times.to_micros(new_within), F.lit(False))

    by_template = by_device.groupBy("template").agg(
        F.sum("messages").alias("template_messages"),
        F.count("*").alias("template_devices"),
        (F.sum("messages") < rare_share * (total or 0)).alias("is_rare"),
        is_new(F.min("first_seen")).alias("is_new"),
    )
    return by_device.join(by_template, "template").withColumn(
        "is_new_for_device", is_new(F.col("first_seen"))
    )
