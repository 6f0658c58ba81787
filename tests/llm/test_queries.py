"""Test the built-in queries and the pipeline on realistic, edge-case and empty tables."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from flowsift.llm import queries
from flowsift.llm.frames import arrow_schema
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, sentence, words

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
CLASHING_NAMES = (
    "id row score kept secrets pii n_hit key word n_tokens component_id a.b".split()
)
MAIN_TABLES = {
    queries.secret_scan: "documents",
    queries.benchmark_contamination: "documents",
    queries.personal_data: "documents",
    queries.minhash_duplicates: "documents",
    queries.embedding_duplicates: "embeddings",
    queries.warc_round_trip: "pages",
    queries.quality_scores: "documents",
    queries.sentence_pieces: "documents",
    queries.language_model_scores: "documents",
    queries.toxicity_scores: "documents",
}

CLEAN_TEXTS = {
    i: "\n".join(sentence(10 * i + k, 30) for k in range(4)) for i in range(40)
}
# The spam and the credential are synthetic test data.
LOW_QUALITY_TEXTS = {i: "$$$ ".join(words(i, 60)).upper() for i in range(40, 55)}
BENCHMARK_QUESTION = sentence(9000, 15)
INJECTED_TEXTS = {
    60: CLEAN_TEXTS[3],
    61: CLEAN_TEXTS[4] + " Fin.",
    62: f"{sentence(9001, 80)} {BENCHMARK_QUESTION}",
    63: f"{sentence(9002, 80)} password=c0rrecth0rse {sentence(9003, 80)}",
}
TEXTS = [
    *(CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items(),
    *enumerate(EDGE_CASE_TEXTS, 70),
    (5, CLEAN_TEXTS[5]),
    (None, None),
]
ROWS = {
    "documents": [(i, text, None, "hot", len(text or "")) for i, text in TEXTS],
    "labels": [
        (i, int(i in CLEAN_TEXTS), i % 2) for i in [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, 0]
    ]
    + [(None, None, None)],
    "benchmark": [(1, BENCHMARK_QUESTION), (1, BENCHMARK_QUESTION), (None, None)],
    "embeddings": [(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (None, None, None)],
    "pages": [(1, "u", "<p>"), (1, "u", "<p>"), (None, None, None)],
}


def write_tables(output_dir, rows_by_table, extra_columns=()):
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        arrow_table = pa.Table.from_pylist(records, schema)
        for column in extra_columns:
            arrow_table = arrow_table.append_column(
                column, pa.array(["mine"] * len(arrow_table))
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def hostile_corpus(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hostile"), ROWS, CLASHING_NAMES)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("nothing"), {})


@pytest.mark.parametrize("query", MAIN_TABLES)
def test_preserves_row_count_with_nulls_duplicates_and_column_collisions(
    spark, hostile_corpus, query
):
    rows = query(spark, hostile_corpus).collect()
    assert len(rows) == len(ROWS[MAIN_TABLES[query]])
    assert not any("mine" in tuple(row) for row in rows)


@pytest.mark.parametrize("query", [*MAIN_TABLES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.language_model_scores, queries.UNIGRAM_SCORES_SQL),
        (queries.warc_round_trip, queries.REVISITS_SQL),
    ],
    ids=["unigram scores", "revisits"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        actual = sorted(query(spark, sample_dir).select(expected.columns).collect())
        assert list(map(tuple, actual)) == list(
            map(pytest.approx, sorted(expected.fetchall()))
        )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir, query, label):
    labels_df = queries.read(spark, sample_dir, "labels")
    rows = (
        query(spark, sample_dir).filter("held_out").join(labels_df, "doc_id").collect()
    )
    n_errors = sum(row.predicted != row[label] for row in rows)
    n_positives = sum(row[label] for row in rows)
    assert n_errors <= 0.05 * len(rows)
    assert n_errors <= min(n_positives, len(rows) - n_positives) / 2


def test_each_stage_applies_its_transform_and_preserves_clean_documents(
    spark, hostile_corpus, tmp_path
):
    docs, outputs = queries.read(spark, hostile_corpus, "documents"), []
    original_by_id = {row.doc_id: row for row in docs.collect()}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, hostile_corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(
            sorted(docs.filter("doc_id < 70").collect(), key=lambda row: row.doc_id)
        )

    high_quality, deduplicated, decontaminated, redacted, encoded = (
        [r.doc_id for r in rows] for rows in outputs
    )
    assert high_quality == sorted([*CLEAN_TEXTS, 5, *INJECTED_TEXTS])
    assert deduplicated == [*CLEAN_TEXTS, 62, 63]
    assert decontaminated == redacted == encoded == [*CLEAN_TEXTS, 63]
    *clean_rows, redacted_row = outputs[3]
    assert clean_rows == [original_by_id[i] for i in CLEAN_TEXTS]
    assert redacted_row.text == INJECTED_TEXTS[63].replace(
        "password=c0rrecth0rse", "[SECRET]"
    )
    assert redacted_row.n_chars == len(redacted_row.text)
    assert all(row.round_trip and row.n_tokens > 0 for row in outputs[4])


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, hostile_corpus, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def apply_filter(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply_filter

    first_stage = make_stage("first", "doc_id < 10")
    failing_stage = make_stage("second", "assert_true(doc_id != 9) IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.run(spark, hostile_corpus, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id > 6")]
    )
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, hostile_corpus, str(tmp_path))
        assert collect_column(result_df, "doc_id") == [7, 8, 9]
    assert started_stages == ["first", "second", "second"]
