import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from flowsift.llm import pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    sentence,
    table,
)

ALPHABET = [
    *"the quick  brown\n\t.,=-019",
    "é",
    "ß",
    "中",
    "😀",
    "\x00",
    "𒀀",
    "<s>",
    "   ",
    "ing",
]
TEXTS = [
    *(sentence(seed, 80) for seed in range(20)),
    *("".join(random.Random(seed).choices(ALPHABET, k=200)) for seed in range(50)),
    "internationalization" * 2000,
    " " * 300 + "=" * 300,
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{pieces.DEFAULT_MODEL_FILE}"
    )


def test_encode_without_dropout_matches_sentencepiece(spark, vocabulary, library):
    encoded_df = pieces.encode(make_documents(spark, TEXTS), vocabulary, dropout=0)
    assert collect_column(encoded_df, "token_ids") == library.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip_with_dropout(spark, vocabulary, library, dropout):
    encoded_df = pieces.encode(
        make_documents(spark, TEXTS + EDGE_CASE_TEXTS), vocabulary, dropout
    )
    decoded_rows = sorted(pieces.decode(encoded_df, vocabulary).collect())
    assert [row.text for row in decoded_rows] == [
        text or "" for text in TEXTS + EDGE_CASE_TEXTS
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in decoded_rows
    )
    assert (
        library.decode([row.token_ids for row in decoded_rows[: len(TEXTS)]]) == TEXTS
    )


def test_segmentation_depends_on_seed_and_key_but_not_partitioning(spark, vocabulary):
    docs_df = make_documents(spark, [sentence(0, 300)] * 6)

    def collect_token_ids(df, **kwargs):
        return list(
            map(
                tuple,
                collect_column(pieces.encode(df, vocabulary, **kwargs), "token_ids"),
            )
        )

    baseline_ids = collect_token_ids(docs_df)
    assert collect_token_ids(docs_df.repartition(3)) == baseline_ids
    assert len({*baseline_ids, *collect_token_ids(docs_df, seed=1)}) == 12
    assert (
        len(collect_token_ids(docs_df, dropout=0)[0])
        < len(baseline_ids[0])
        < len(collect_token_ids(docs_df, dropout=0.5)[0])
    )


def test_single_merge_is_skipped_at_dropout_rate(vocabulary):
    token_ids = pieces._encode_chunk(
        vocabulary, ["a" + " a" * 19_999], np.array([7]), 0.25
    )
    assert len(token_ids.flatten()) / 20_000 == pytest.approx(1.25, abs=0.01)


def test_vectorized_and_heap_merges_produce_same_token_ids(vocabulary, monkeypatch):
    keys = np.arange(len(TEXTS)) << 32
    vectorized_ids = pieces._encode_chunk(vocabulary, TEXTS, keys, 0.3)
    monkeypatch.setattr(pieces, "_LENGTH_STEPS", (1,))
    assert pieces._encode_chunk(vocabulary, TEXTS, keys, 0.3) == vectorized_ids


def test_decode_emits_replacement_characters_for_invalid_token_ids(spark, vocabulary):
    token_id_lists = [
        None,
        [],
        [1, 2],
        [None, -5, 10**6],
        [int(vocabulary.byte_ids[0xC3])],
    ]
    df = table(
        spark, list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    assert collect_column(pieces.decode(df, vocabulary), "text") == [
        "",
        "",
        "",
        "���",
        "�",
    ]
