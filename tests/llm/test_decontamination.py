import random
import re

import pytest

from flowsift.llm.decontamination import find_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, table


def tokenize_normalized(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_ngram_overlap(text, items, window):
    tokens = tokenize_normalized(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize_normalized(item_text)
        n = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1) if n
        }
        for i in range(len(tokens)):
            if tuple(tokens[i : i + n]) in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(str(i) for i in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    "max_pattern_bytes", [1 << 20, 150], ids=["one automaton", "several"]
)
def test_contamination_matches_reference_ngram_overlap(spark, max_pattern_bytes):
    rng = random.Random(0)
    fragments = ["a ", "AB, ", "É-", "é\n", "b_", "😀 ", "7. ", "ab"]

    def generate_text(length):
        return "".join(rng.choices(fragments, k=length))

    items = [(i, generate_text(rng.randint(2, 8))) for i in range(12)]
    items += [items[0], (None, "b b"), (20, None), (21, "?!")]
    texts = [generate_text(rng.randint(1, 80)) for _ in range(100)] + [
        generate_text(20_000),
        *EDGE_CASE_TEXTS,
    ]
    contamination_df = find_contamination(
        make_documents(spark, texts),
        table(spark, items, "item_id long, text string"),
        window=4,
        max_pattern_bytes=max_pattern_bytes,
    )
    rows = sorted(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    )
    assert [row[1:] for row in rows] == [
        reference_ngram_overlap(text, items, 4) for text in texts
    ]


def test_question_and_answer_passage_offsets_refer_to_original_text(spark):
    text = "😀 Quiz:  WHAT is\nthe —  no. What   is THE capital?! It's Ñuble-city, they say."
    item = ("q1", "what is the capital", "Ñuble city")
    benchmark_df = table(spark, [item], "id string, q string, a string")
    row = find_contamination(
        make_documents(spark, [text]),
        benchmark_df,
        item_id_col="id",
        item_text_cols=("q", "a"),
    ).first()
    assert [text[p.start : p.end] for p in row.passages] == [
        "What   is THE capital",
        "Ñuble-city",
    ]
    assert row.item_ids == ["q1"]


def test_empty_benchmark_produces_no_matches(spark):
    empty_benchmark_df = table(spark, [], "item_id long, text string")
    row = find_contamination(
        make_documents(spark, ["some words"]), empty_benchmark_df
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.passages) == (2, 0, [], [])
