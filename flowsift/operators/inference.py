"""Batch inference with a caller-supplied language model.

A model is any picklable callable. It is serialized to the executors and called on batches of
texts, so it can wrap local weights or an API client. `RuleBasedModel` is the default.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TextGenerator(Protocol):
    """Returns one completion per prompt."""

    def __call__(
        self, prompts: list[str], max_tokens: int, temperature: float
    ) -> list[str]: ...


class TextClassifier(Protocol):
    """Returns one of the labels per text."""

    def __call__(self, texts: list[str], labels: Sequence[str]) -> list[str]: ...


class Model(Protocol):
    """Acts as a `TextClassifier` when called with `labels`, and otherwise as a `TextGenerator`."""

    def __call__(self, prompts: list[str], **kwargs) -> list[str]: ...


def generate_text(
    df: DataFrame,
    prompt_col: str,
    model: TextGenerator,
    output_col: str,
    temperature: float,
    max_tokens: int = 1024,
) -> DataFrame:
    """Add `output_col` with the model's completion of `prompt_col`, or null for a null prompt."""

    def generate_batch(prompts: list[str]) -> list[str]:
        return model(prompts, max_tokens=max_tokens, temperature=temperature)

    return df.withColumn(output_col, _apply_batch_udf(generate_batch, prompt_col))


def classify_text(
    df: DataFrame,
    text_col: str,
    labels: Sequence[str],
    model: TextClassifier,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the predicted label. A prediction not in `labels` raises an error."""

    def classify_batch(texts: list[str]) -> list[str]:
        predictions = list(model(texts, labels=labels))
        if invalid_labels := set(predictions) - set(labels):
            raise ValueError(
                f"the model answered {invalid_labels}, which are not among {labels}"
            )
        return predictions

    return df.withColumn(output_col, _apply_batch_udf(classify_batch, text_col))


def _apply_batch_udf(
    predict_fn: Callable[[list[str]], list[str]], text_col: str
) -> Column:
    def predict_non_null(texts: pd.Series) -> pd.Series:
        non_null = texts.dropna()
        predictions = list(predict_fn(non_null.tolist())) if len(non_null) else []
        return pd.Series(predictions, index=non_null.index, dtype="string").reindex(
            texts.index
        )

    # Inference is expensive and may use sampling, so the optimizer must not repeat or reorder it.
    return F.pandas_udf(predict_non_null, "string").asNondeterministic()(text_col)
