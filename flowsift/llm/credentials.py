"""Detect credentials in text by pattern and entropy, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.evaluation import evaluate_once
from flowsift.llm.frames import text_of, expand_struct
from flowsift.llm.spans import find_all, mask_spans


@dataclass(frozen=True)
class CredentialRule:
    """A regex for a known credential format. `group` must capture at least `min_length` chars."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet and its entropy threshold.

    A token is flagged if any window has at least `min_bits` of entropy per character. Tokens longer
    than `max_length` are left to a class with a wider window, which has a lower error rate.
    """

    name: str
    alphabet: str
    window: int
    min_bits: float
    max_length: float = inf


RULES = (
    CredentialRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    CredentialRule("access", "AKIA[A-Z0-9]{12,}"),
    CredentialRule("hex", "[0-9a-f]{32,}"),
)

_BASE32 = ascii_uppercase + "234567"
_BASE64 = ascii_letters + digits + "+/_-"

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", hexdigits, window=24, min_bits=3.1),
    CharacterClass("hex", hexdigits, window=16, min_bits=2.8, max_length=23),
    CharacterClass("base32", _BASE32, window=24, min_bits=3.6),
    CharacterClass("base32", _BASE32, window=16, min_bits=3.2, max_length=23),
    CharacterClass("base64", _BASE64, window=24, min_bits=4.0),
    CharacterClass("base64", _BASE64, window=16, min_bits=3.49, max_length=23),
)

# Common false positives: strings that can have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[0-9_+/-]+$",  # numbers and dates
    r"^[A-Z_+/-]+$",  # constants and all-caps words
    r"^(?:[A-Z]?[a-z]{2,}+|[_+/-]++[0-9]*+)++[0-9]*+$",  # words, identifiers, paths and slugs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # subresource integrity digests
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",  # placeholders and sequential characters
    # Short identifiers with acronyms or numbers, which a short window cannot distinguish from keys.
    r"^(?=.{0,23}$)(?=.*[a-z]{4})"
    r"(?:[A-Z]*+(?=[a-z]{0,3}[aeiouy])[a-z]{3,}+|[A-Z]{2,}+|[a-z]?[0-9]++|[_+/-]++)++$",
)


def max_window_entropy(
    token: Column, char_class: CharacterClass, stop_threshold: float = inf
) -> Column:
    """Return a token's maximum sliding-window Shannon entropy, in bits per character.

    The token must consist of characters in `char_class`. A window of w characters with counts c
    has entropy log2(w) - sum(c log2 c) / w. Each slide changes only two counts, so the sum is
    updated incrementally. Updates stop at the first window that reaches `stop_threshold`, which
    keeps long blobs cheap. Returns null for a token shorter than w.
    """
    width = char_class.window
    terms = [count * log2(count) if count else 0.0 for count in range(width + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def get_max_entropy(state: Column) -> Column:
        return log2(width) - state.least / width

    def slide_window(state: Column, step: Column) -> Column:
        added = term_deltas[state.counts[step.entering]]
        removed = F.when(
            step.leaving >= 0, term_deltas[state.counts[step.leaving] - 1]
        ).otherwise(0.0)
        total = state.total + F.when(
            step.entering != step.leaving, added - removed
        ).otherwise(0.0)
        counts = F.transform(
            state.counts,
            lambda n, i: n
            + (i == step.entering).cast("int")
            - (i == step.leaving).cast("int"),
        )
        min_total = F.when(step.full, F.least(state.least, total))
        next_state = F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )
        return F.when(get_max_entropy(state) >= stop_threshold, state).otherwise(
            next_state
        )

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("entering"),
                F.when(i >= width, symbols[i - width]).otherwise(-1).alias("leaving"),
                (i >= width - 1).alias("full"),
            ),
        )

    symbols = F.transform(
        F.split(token, ""), lambda c: F.instr(F.lit(char_class.alphabet), c) - 1
    )
    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(char_class.alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("double").alias("least"),
    )
    return F.aggregate(
        evaluate_once(symbols, build_steps),
        initial_state,
        slide_window,
        get_max_entropy,
    )


def _make_span(kind: str, rank: int, start: Column, end: Column) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(rank).alias("rank"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
    )


def _find_rule_spans(text: Column, rule: CredentialRule, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.min_length
        )

    matches = F.filter(find_all(text, rule.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _make_span(rule.kind, rank, match.start, match.end)
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def find_tokens(source: Column, alphabet: str, min_length: int) -> Column:
        charset = "".join(c if c.isalnum() else f"\\{c}" for c in sorted(set(alphabet)))
        tokens = find_all(source, f"(?<![{charset}])[{charset}]{{{min_length},}}")
        return (
            F.filter(tokens, lambda token: ~token.value.rlike(allow_regex))
            if allow_regex
            else tokens
        )

    def find_class_spans(
        candidate: Column, char_class: CharacterClass, rank: int
    ) -> Column:
        threshold = char_class.min_bits
        tokens = F.filter(
            find_tokens(candidate.value, char_class.alphabet, char_class.window),
            lambda token: (
                (F.length(token.value) <= char_class.max_length)
                & (max_window_entropy(token.value, char_class, threshold) >= threshold)
            ),
        )
        kind = f"entropy_{char_class.name}"
        offset = candidate.start
        return F.transform(
            tokens,
            lambda token: _make_span(
                kind, rank, offset + token.start, offset + token.end
            ),
        )

    def scan_candidate(candidate: Column) -> Column:
        ranked = enumerate(classes, first_rank)
        return F.concat(
            *(
                find_class_spans(candidate, char_class, rank)
                for rank, char_class in ranked
            )
        )

    candidates = find_tokens(
        text, "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    return F.flatten(F.transform(candidates, scan_candidate))


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[CredentialRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column of (`kind`, `start`, `end`) spans.

    Spans are sorted by start, with ties broken by the order of `rules` and then `classes`.

    Matches of `rules` are always reported. The entropy check runs on long tokens of key
    characters. A candidate token, or a single-class token within it, is suppressed if it matches
    a pattern in `allow_list`. No shuffle is needed, and runtime is linear in text length.

    All rows are preserved, including duplicates, and empty input gives empty output. Null or empty
    text has no spans. Other columns can be of any type; an existing `secrets` column is replaced.
    """

    def find_spans(text: Column) -> Column:
        span_arrays = [
            _find_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)
        ]
        if classes:
            span_arrays.append(
                _find_entropy_spans(text, classes, allow_list, len(rules))
            )
        return F.transform(
            F.sort_array(F.concat(*span_arrays)),
            lambda s: F.struct(
                s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")
            ),
        )

    return expand_struct(
        docs, F.struct(evaluate_once(text_of(text_col), find_spans).alias("secrets"))
    )


def redact_secrets(
    docs: DataFrame, text_col: str = "text", marker: str = "[SECRET]"
) -> DataFrame:
    """Mask the spans found by `find_secrets`. Null text and text without spans are unchanged."""
    return docs.withColumn(
        text_col, mask_spans(F.col(text_col), F.col("secrets"), marker)
    )
