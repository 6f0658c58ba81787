"""Detect PII with regex matching, validation and context-based confidence scoring."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.frames import Columns, with_arrow_columns, text_of
from flowsift.llm.spans import mask_spans

_SPANS_SCHEMA = "pii array<struct<kind: string, start: int, end: int, score: double>>"
_CONTEXT_WEIGHT = 0.35

# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

# Context words suggesting that a nearby number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order part release serial sku version".split()
)


def _extract_digits(value: str) -> list[int]:
    return [int(c) for c in value if c.isdigit()]


def is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether the value has 15 to 34 alphanumerics and passes the ISO 13616 mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(c, 36)) for c in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(value: str) -> bool:
    """Return whether a nine-digit US bank routing number passes the 3-7-1 checksum."""
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(value))
        )
        % 10
        == 0
    )


def is_dni(value: str) -> bool:
    """Return whether a Spanish identity number (DNI) ends in the correct check letter."""
    return _DNI_LETTERS[int(value[:8]) % 23] == value[-1]


def is_ssn(value: str) -> bool:
    """Return whether a US Social Security number falls within the issued ranges."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(value: str) -> bool:
    """Return whether every octet is at most 255. Leading zeros are allowed."""
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Return whether the value is an IPv6 address with at least three explicit groups."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def is_phone_number(value: str) -> bool:
    """Return whether the value has 9 to 15 digits."""
    return 9 <= len(_extract_digits(value)) <= 15


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `trigger` is a cheap RE2 prefilter that must match every text that `pattern` matches. A match
    that passes the `confirm` validator gets the base `score`, boosted if a `context` word is nearby.
    With `may_overrun`, an invalid match is retried with trailing space-separated groups removed.
    """

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    may_overrun: bool = False

    def find(
        self, text: str, context_chars: int
    ) -> Iterator[tuple[str, int, int, float]]:
        """Yield valid leftmost non-overlapping matches, scored using `context_chars` on each side."""
        for match in regex.finditer(self.pattern, text):
            value = match[0]
            while value and not self.confirm(value):
                value = value.rpartition(" ")[0] if self.may_overrun else ""
            if value:
                start = match.start()
                end = match.start() + len(value)
                context_text = f"{text[max(0, start - context_chars) : start]} {text[end : end + context_chars]}"
                yield self.kind, start, end, self._score(context_text)

    def _score(self, context_text: str) -> float:
        words = set(regex.findall(r"\p{L}+", context_text.lower()))
        context_signal = bool(words.intersection(self.context.split())) - bool(
            words & _NON_PII_CONTEXT_WORDS
        )
        return round(
            min(1.0, max(0.0, self.score + _CONTEXT_WEIGHT * context_signal)), 4
        )


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_HOST_CONTEXT_WORDS = "address client host ip ipv login server"

# The lookbehinds in the first two patterns do not affect the matches. They stop the search from
# restarting at each character of a long run, which would take quadratic time.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@[A-Za-z0-9-]",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))"
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirm=bool,
        score=0.95,
        context="contact correo courriel email mail",
    ),
    Recognizer(
        kind="ip",
        trigger=r"[0-9]\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=is_ipv4,
        score=0.85,
        context=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="card",
        trigger="[0-9](?:[ -]?[0-9]){12}",
        pattern="[0-9]++(?:[ -][0-9]++)*+",
        confirm=is_card_number,
        score=0.85,
        context="card carte credit debit karte mastercard payment tarjeta visa",
    ),
    Recognizer(
        kind="phone",
        trigger=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=is_phone_number,
        score=0.85,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="iban",
        trigger="[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=is_iban,
        score=0.9,
        context="account bank compte cuenta iban konto transfer",
        may_overrun=True,
    ),
    Recognizer(
        kind="ipv6",
        trigger=":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        confirm=is_ipv6,
        score=0.7,
        context=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        kind="dni",
        trigger="[0-9]{8}-?[A-Z]",
        pattern=r"\b[0-9]{8}-?[A-Z]\b",
        confirm=is_dni,
        score=0.6,
        context="dni documento identidad nif",
    ),
    Recognizer(
        kind="ssn",
        trigger="-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_ssn,
        score=0.5,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        kind="routing",
        trigger="[0-9]{9}",
        pattern=r"\b[0-9]{9}\b",
        confirm=is_routing_number,
        score=0.3,
        context="aba bank routing wire",
    ),
    Recognizer(
        kind="local_phone",
        trigger="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        confirm=is_phone_number,
        score=0.4,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    context_chars: int = 40,
) -> DataFrame:
    """Add a `pii` column of spans (`kind`, `start`, `end`, `score`) scoring at least `min_score`.

    Spans are ordered by recognizer, then start, with offsets in code points. Spans of different
    kinds may overlap. At the default `min_score`, emails, IPv4 addresses, cards, international
    phone numbers and IBANs are reported regardless of context, while routing and local phone
    numbers require a context word.

    No shuffle is needed. All rows are preserved, including duplicates and texts of any length, and
    empty input returns no rows. Null or empty text has no spans. Other columns pass through
    unchanged, but an existing `pii` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        spans: list[list[tuple]] = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            for row_idx in np.flatnonzero(
                pc.match_substring_regex(texts, recognizer.trigger)
            ):
                matches = recognizer.find(texts[row_idx].as_py(), context_chars)
                spans[row_idx] += [span for span in matches if span[-1] >= min_score]
        return {"pii": spans}

    return with_arrow_columns(
        docs, [text_of(text_col)], scan_batch, _SPANS_SCHEMA, chunk_size=4 << 20
    )


def redact_pii(
    pii_df: DataFrame, text_col: str = "text", marker: str = "[PII]"
) -> DataFrame:
    """Mask the spans detected by `find_pii`. Null text and text without spans are unchanged."""
    return pii_df.withColumn(
        text_col, mask_spans(F.col(text_col), F.col("pii"), marker)
    )
