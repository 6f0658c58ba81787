"""Corpus operators with production settings, exposed as functions of (spark, data_dir).

`data_dir` contains `documents`, `labels`, `benchmark`, `embeddings` and `pages` as `<name>.parquet`.
Each query reads full tables and returns one row per document, vector or page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm import (
    credentials,
    decontamination,
    embeddings,
    lm_scoring,
    minhash,
    pieces,
    pii,
    quality,
    toxicity,
    warc,
)
from flowsift.llm.labelled import in_fold
from flowsift.llm.spans import format_spans
from flowsift.sources.scratch import create_scratch_folder

MIN_QUALITY = 0.7


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _summarize_spans(
    spans_df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a SHA-256 digest of the `base_kinds` spans, plus all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secret assignments, access keys, hex keys and other high-entropy strings."""
    secrets_df = credentials.find_secrets(read(spark, data_dir, "documents"))
    return _summarize_spans(secrets_df, "secrets", ("assign", "access", "hex"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the words in each document that are covered by benchmark 10-grams."""
    contamination_df = decontamination.find_contamination(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.to_json("passages").alias("passages"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for email and IP addresses, card and phone numbers, and other PII."""
    pii_df = pii.find_pii(read(spark, data_dir, "documents"))
    return _summarize_spans(pii_df, "pii", ("email", "ip", "card", "phone"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return minhash.find_near_duplicate_groups(
        read(spark, data_dir, "documents"), threshold=0.85
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group at a cosine threshold of 0.9."""
    return embeddings.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.9
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, fetch each URL via the index and return record metadata.

    If `output_dir` is omitted, the archive is temporary and lasts as long as the session.
    """
    if output_dir is None:
        scratch_folder = create_scratch_folder(spark)
        scratch_folder.remove_at_exit()
        output_dir = scratch_folder.path
    pages = read(spark, data_dir, "pages")
    warc.write_archive(pages, output_dir, min_revisit_bytes=0)
    return warc.fetch_records(pages, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


REVISITS_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes,
        if(page_id = original, 'response', 'revisit') AS record_type,
        nullif(original, page_id) AS refers_to
    FROM (
        SELECT *, min(page_id) OVER (PARTITION BY payload) AS original
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
"""


def _select_predictions(
    scored_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)


def is_quality_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return in_fold(2, 4)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a line-level quality model and flag those that meet `MIN_QUALITY`."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality(
        docs, read(spark, data_dir, "labels").filter(~is_quality_holdout())
    )
    return _select_predictions(
        quality.score_quality(docs, model), is_quality_holdout(), MIN_QUALITY
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode documents as SentencePiece ids with 10% BPE dropout and a round-trip check."""
    encoded_df = pieces.encode(
        read(spark, data_dir, "documents"), pieces.load_vocabulary(model_file)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score text likelihood with context-mixing and unigram models trained on 80% of documents."""
    docs = read(spark, data_dir, "documents")
    is_holdout = in_fold(1, 5)
    scored_df = lm_scoring.score_texts(
        docs, lm_scoring.fit_language_model(docs.filter(~is_holdout))
    )
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), *scored_df.columns[1:]
    )


# DuckDB has no CRC-32 function, so compute it bitwise over the id with polynomial 0xEDB88320.
UNIGRAM_SCORES_SQL = r"""
    WITH folded AS (
        SELECT doc_id, text, xor(4294967295, list_reduce(
            flatten([[(ascii(c) >> b & 1)::BIGINT FOR b IN range(8)]
                FOR c IN string_split(doc_id::VARCHAR, '')]),
            lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295
        )) % 5 = 1 AS held_out
        FROM documents
    ), tokens AS (
        SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'), ' end')) AS token
        FROM folded
    ), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
        (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.5) / (SELECT sum(c) + 0.5 * (count(*) + 1) FROM counts)))
            AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by comparing its likelihood under toxic and ordinary language models."""
    docs = read(spark, data_dir, "documents")
    is_holdout = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), is_holdout, 0.5)
