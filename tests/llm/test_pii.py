"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re

from repeatbuyer.llm import queries
from repeatbuyer.llm.pii import find_personal_data
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    sha256_hex,
    make_document_rows,
    create_documents_df,
    read_rows,
)

CARD = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and passes_luhn_check(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_idx, pii_type, match.end())
        for rule_idx, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    counts = (
        sum(span[2] == pii_type for span in spans) for pii_type in REFERENCE_RULES
    )
    return (
        doc_id,
        *counts,
        sha256_hex(
            ",".join(f"{pii_type}:{start}:{end}" for start, _, pii_type, end in spans)
        ),
    )


def test_base_spans_match_reference_patterns(spark, tiny_data, data_with):
    rng = random.Random(1)
    fragments = [
        *"a_@.. -+()\n0",
        "b.c",
        "x@y.z",
        "1.2",
        "255",
        "256",
        "0004",
        CARD,
        "+44 20",
        "7946",
    ]
    fragments += ["\U0001f600", "\u0663", "order ", "9" * 12]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *random_texts, "a@b.c_d@e.f"]
    ) + read_rows(tiny_data, "documents")
    report_df = queries.personal_data(spark, data_with(documents=rows))
    expected = [reference_pii_report(*row[:2]) for row in rows]
    assert_same_rows(report_df.drop("spans", "top_score"), expected)
    assert all(any(row[col_idx] for row in expected) for col_idx in range(1, 5))


def test_redaction_depends_on_checksums_and_context(spark):
    expected_redactions = {
        f"pay {CARD} now": "pay [CARD] now",
        "pay 4111 1111 1111 1112 now": None,
        "to GB82 WEST 1234 5698 7654 32 THEN": "to [IBAN] THEN",
        "to DE89370400440532013000.": "to [IBAN].",
        "to DE89370400440532013001.": None,
        "SSN: 123-45-6789": "SSN: [SSN]",
        "SSN: 666-45-6789": None,
        "part 123-45-6789": None,
        "Call (202) 555-0143.": "Call [LOCAL_PHONE].",
        "recall 202-555-0143": None,
        'api_key = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'api_key = "[SECRET]"',
        "commit a1b2c3d4e5f6a7b8c9d0e1f2": None,
        "the key is internationalisation_matters": None,
    }
    redacted = collect_ordered_by_id(
        find_personal_data(create_documents_df(spark, expected_redactions)), "redacted"
    )
    assert redacted == [
        after or before for before, after in expected_redactions.items()
    ]


def test_context_adjusts_score_without_dropping_base_span(spark):
    texts = ["at 10.0.0.1", "server 10.0.0.1", "version 10.0.0.1"]
    spans = collect_ordered_by_id(
        find_personal_data(create_documents_df(spark, texts)), "pii_spans"
    )
    assert [span.score for (span,) in spans] == [0.7, 1.0, 0.5]


def test_redaction_uses_code_point_offsets_and_covers_overlapping_spans(spark):
    texts = [
        "\ufeff\U0001f600 a@b.cd\ufeff!",
        "+1 202 555 10.0.0.1@b.cd, 1.2.3.4",
        None,
    ]
    assert collect_ordered_by_id(
        find_personal_data(create_documents_df(spark, texts)), "redacted"
    ) == [
        "\ufeff\U0001f600 [EMAIL]\ufeff!",
        "[PHONE], [IP]",
        None,
    ]


def test_handles_very_long_matches_and_many_spans(spark):
    texts = [
        "1 " * 200_000,
        "7" * 400_000 + " @",
        f"a@{'b.' * 100_000}c",
        "\xe9 a@b.c" * 30_000,
    ]
    redacted = collect_ordered_by_id(
        find_personal_data(create_documents_df(spark, texts)), "redacted"
    )
    assert redacted == [*texts[:2], "[EMAIL]", "\xe9 [EMAIL]" * 30_000]
