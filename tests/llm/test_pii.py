"""PII detection and redaction tests. All addresses and numbers are synthetic or published samples."""

import random
import re

from flowsift.llm import pii
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, make_documents


def luhn(value):
    digits = re.sub(r"\D", "", value)[::-1]
    checksum = sum(
        int("0246813579"[int(d)] if i % 2 else d) for i, d in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: 9 <= len(re.sub(r"\D", "", v)) <= 15,
    ),
}


def collect_pii_spans(spark, texts):
    return collect_column(pii.find_pii(make_documents(spark, texts)), "pii")


def test_common_pii_types_match_regex_reference_in_any_context(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        "1.",
        "025.",
        "4111",
        "12 ",
        "-",
        "+1",
        "(",
        "😀",
        " order ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)] + [
        "a@b.c_d@e.f",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PII_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for text in texts
    ]
    assert {span[0] for spans in expected for span in spans} == set(PII_PATTERNS)
    assert [
        [s[:3] for s in spans if s.kind in PII_PATTERNS]
        for spans in collect_pii_spans(spark, texts)
    ] == expected


def test_additional_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban GB82 WEST 1234 5698 7654 32"],
        "BE68 5390 0754 7034 EUR": ["iban BE68 5390 0754 7034"],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "12345678Z but not 12345678A": ["dni 12345678Z"],
        "from 2001:db8::7 at 10:30:15": ["ipv6 2001:db8::7"],
        "it is 078-05-1120, not 666-05-1120": ["ssn 078-05-1120"],
        "serial 078-05-1120": [],
        "routing 123456780": ["routing 123456780"],
        "just 123456780": [],
        "call (202) 555-0143": ["local_phone (202) 555-0143"],
        "sum 202 555 0143": [],
    }
    results = zip(cases, collect_pii_spans(spark, list(cases)))
    assert {
        t: [f"{s.kind} {t[s.start : s.end]}" for s in spans] for t, spans in results
    } == cases


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "version 10.1.2.3",
        "see 10.1.2.3",
        "server 10.1.2.3",
        f"server{' ' * 50}10.1.2.3",
    ]
    assert [spans[0].score for spans in collect_pii_spans(spark, texts)] == [
        0.5,
        0.85,
        1.0,
        0.85,
    ]


def test_long_runs_scan_in_linear_time_and_trailing_pii_is_redacted(spark):
    long_runs = f"{'a' * 300_000} {'1' * 300_000} {'9' * 5000}.1.1.1 "
    pii_df = pii.find_pii(
        make_documents(spark, [long_runs + "me@example.com", *EDGE_CASE_TEXTS])
    )
    assert collect_column(pii.redact_pii(pii_df), "text") == [
        long_runs + "[PII]",
        *EDGE_CASE_TEXTS,
    ]
