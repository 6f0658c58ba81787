"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from flowsift.llm import credentials
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents

RANDOM_KEY = "q7Zp2LxV9bKt4WmY8cHs3RdN6fJg"
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def collect_secret_spans(spark, texts, **options):
    secrets_df = credentials.find_secrets(make_documents(spark, texts), **options)
    return [
        [tuple(span) for span in spans]
        for spans in collect_column(secrets_df, "secrets")
    ]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        " = ",
        ":",
        "'",
        "AKIA",
        "Q7X9Z2",
        "0f" * 9,
        "😀",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += ["token: token : abcdefghi", "é token=abcdefghi " * 3000]
    assert collect_secret_spans(spark, texts, classes=()) == [
        reference_secret_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "characters", credentials.CHARACTER_CLASSES, ids=lambda c: c.name
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(1), characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[: n + 1], k=n + 20)) for n in range(64)
    ]

    def reference_max_entropy(text):
        window_counts = (
            Counter(text[i : i + width]) for i in range(len(text) - width + 1)
        )
        entropies = [
            -sum(n / width * log2(n / width) for n in w.values()) for w in window_counts
        ]
        return pytest.approx(max(entropies), abs=1e-9) if entropies else None

    entropy = credentials.max_window_entropy(F.col("text"), characters)
    assert collect_column(
        make_documents(spark, texts).withColumn("h", entropy), "h"
    ) == list(map(reference_max_entropy, texts))


def test_entropy_detects_unlabelled_keys_and_ignores_benign_strings(spark):
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft",
        "quickBrownFoxJumpsOverTheLazyDog",
        "/usr/share/doc/quick-brown-fox-jumps/2024",
        "3f2b8c1e-9a4d-4e7f-b6a0-5c1d2e3f4a5b",
        "q7Zp2LxV9bKt4WmY8cHs3RdN6fJgEXAMPLE",
        "word" * 50_000,
    ]
    padded_key = "z" * 200 + RANDOM_KEY + "z" * 200
    assert collect_secret_spans(
        spark,
        [f"é {RANDOM_KEY}.", padded_key, "9F3A7C1E5B08D264F1A97C3E", *benign_texts],
    ) == [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, 428)],
        [("entropy_hex", 0, 24)],
        *([] for _ in benign_texts),
    ]


def test_entropy_detects_keys_of_at_least_16_characters_without_duplicates(spark):
    lengths = range(16, 26)
    keys = [f"{RANDOM_KEY[:22]}==", "K5XQ2M7TBW3ZJ6RD", "9f3a7c1e93a71f0c"]
    assert collect_secret_spans(spark, [*keys, *(RANDOM_KEY[:n] for n in lengths)]) == [
        [("entropy_base64", 0, 22)],
        [("entropy_base32", 0, 16), ("entropy_base64", 0, 16)],
        [("entropy_hex", 0, 16)],
        *([("entropy_base64", 0, n)] for n in lengths),
    ]
    benign_texts = [
        "getHTTPResponseCode",
        "x86_64-linux-gnu",
        "uncopyrightables",
        "a1" * 9,
    ]
    assert not any(collect_secret_spans(spark, benign_texts))


def test_long_blob_produces_single_span(spark):
    assert collect_secret_spans(spark, [RANDOM_KEY * 20_000]) == [
        [("entropy_base64", 0, 560_000)]
    ]


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    spans = collect_secret_spans(
        spark, [RANDOM_KEY, f"secret: {RANDOM_KEY}"], allow_list=["^q7Zp"]
    )
    assert spans == [[], [("assign", 0, 36)]]


def test_redaction_merges_overlapping_spans_without_python_udf_or_shuffle(spark):
    texts = [
        f"\ufeff😀 token='{'0f3a' * 10}'\ufeff and {RANDOM_KEY}",
        "passwd=hunter22",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = credentials.redact_secrets(
        credentials.find_secrets(make_documents(spark, texts))
    )
    expected = ["\ufeff😀 [SECRET]'\ufeff and [SECRET]", "[SECRET]", *EDGE_CASE_TEXTS]
    assert collect_column(redacted_df, "text") == expected
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
