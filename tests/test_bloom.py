from pyspark.sql import functions as F

from flowsift.operators import bloom
from tests.builders import collect_sorted_tuples


def test_keeps_each_matching_row_once_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_WORDS", 128)
    keys_df = spark.range(1000).selectExpr("id % 500 AS id")
    candidates = collect_sorted_tuples(
        bloom.filter_candidates(spark.range(10_000), keys_df, F.xxhash64("id"))
    )
    assert candidates[:500] == [(n,) for n in range(500)]
    assert len(candidates) < 700
