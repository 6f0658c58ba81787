"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, redact, encode.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` also holds the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns, regardless of their
names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.llm import credentials, decontamination, minhash, pieces, quality
from flowsift.llm.queries import MIN_QUALITY, is_quality_holdout, read
from flowsift.session import build_session
from flowsift.sources import files
from flowsift.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct that protects input columns from name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, scoring null text as empty.

    Duplicate rows are all kept or all dropped. If no document has a training label, all are kept.
    """
    model = quality.fit_quality(
        docs, read(spark, sf_dir, "labels").filter(~is_quality_holdout())
    )
    if not any(model.weights):
        return docs
    scored = quality.score_quality(_pack_rows(docs), model)
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (lowest ID), plus all rows with no words or no ID."""
    groups = minhash.find_near_duplicate_groups(docs, threshold=0.8, shingle_words=5)
    return minhash.keep_one_per_group(_pack_rows(docs), groups).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item. Rows with null or empty text are kept."""
    contamination = decontamination.find_contamination(
        _pack_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return contamination.filter("n_hit = 0").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. All rows are kept; those without secrets are unchanged."""
    redacted = credentials.redact_secrets(credentials.find_secrets(_pack_rows(docs)))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip`. Null text yields no token IDs."""
    return pieces.encode(docs, pieces.load_vocabulary()).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentence_pieces", tokenize),
]


def _load_or_compute_stage(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's output, computing it first unless a previous run completed it.

    Each attempt writes to its own staging folder, so partial output is never read.
    """
    attempt_paths = (
        f"{folder}/_attempts/{n}"
        for n in files.list_names(spark, f"{folder}/_attempts")
    )
    completed_path = next(
        (path for path in attempt_paths if files.exists(spark, f"{path}/ready")), None
    )
    if completed_path is None:
        completed_path = files.TempFolder(spark, f"{folder}/_attempts").path
        compute().write.parquet(f"{completed_path}/rows")
        files.touch(spark, f"{completed_path}/ready")
    files.move_data(spark, f"{completed_path}/rows", folder)
    return spark.read.parquet(folder)


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    With `output_dir`, each result is saved there under its stage name, and a failed run resumes
    after the last completed stage, so new input requires a new folder. Without it, the results
    are only kept for the lifetime of the session.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        if output_dir is None:
            docs = materialize(compute())
        else:
            docs = _load_or_compute_stage(spark, f"{output_dir}/{name}", compute)
    return docs


def main() -> None:
    """Run the pipeline from the command line, and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="folder for the results; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.data_dir, args.output_dir)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output_dir}/{name}").count())


if __name__ == "__main__":
    main()
