"""Tests for license detection. The modified license notices are synthetic test data."""

import random

import pytest

from repeatbuyer.llm import queries
from repeatbuyer.llm.license_templates import TEMPLATES, Template
from repeatbuyer.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_document_rows,
    create_documents_df,
    generate_text,
    read_rows,
    split_words,
)

PHRASES = {
    "gpl": ["gnu", "general", "public", "license"],
    "apache": ["apache", "license"],
    "cc-by": ["cc", "by"],
    "mit": ["mit", "license"],
}
MIT_NOTICE = next(t.text for t in TEMPLATES if t.label == "mit" and t.key_phrases)


def reference_license_report(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        *(f(starts, default=None) for f in (min, max)),
        labels,
    )


def test_base_license_names_match_on_consecutive_words(spark, tiny_data, data_with):
    rng = random.Random(10)
    fragments = [
        "GNU ",
        "General Public ",
        "LICENSE",
        "\n",
        "apache-",
        "CC ",
        "by ",
        "MIT_",
        "\xa0",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "cc by " * 20_000,
        generate_text(1, 100_000) + " MIT License",
    ]
    rows = make_document_rows(texts) + read_rows(tiny_data, "documents")
    report = queries.document_licenses(spark, data_with(documents=rows)).collect()
    assert_same_rows(
        [row[:6] for row in report],
        [reference_license_report(*row[:2]) for row in rows],
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_detects_every_template_embedded_in_text(spark):
    texts = [
        f"{generate_text(1, 40)}\n# {template.text.upper()}\n{generate_text(2, 40)}"
        for template in TEMPLATES
    ]
    results = collect_ordered_by_id(
        scan_licenses(create_documents_df(spark, texts)), "licenses", "score"
    )
    for template, (labels, score) in zip(TEMPLATES, results):
        assert template.label in labels and set(labels) <= {template.label, "cc-by"}
        assert score == (1 if template.key_phrases else 0.5)


def test_fuzzy_notice_match_requires_key_phrases_in_order(spark):
    reworded = MIT_NOTICE.replace("any person", "any living or legal being").replace(
        "files", ""
    )
    texts = [
        reworded,
        MIT_NOTICE.replace("free of charge", "for a charge"),
        " ".join(reversed(MIT_NOTICE.split())),
        "It was hereby granted, free of charge and without restriction.",
    ]
    (labels, score), *other_results = collect_ordered_by_id(
        scan_licenses(create_documents_df(spark, texts)), "licenses", "score"
    )
    assert labels == ["mit"] and 0.7 < score < 1
    assert other_results == [([], 0.0)] * 3


def test_supports_custom_templates(spark):
    docs_df = create_documents_df(spark, ["Under house rules, or the MIT License"])
    (match,) = (
        scan_licenses(docs_df, [Template("own", "House Rules")]).first().license_matches
    )
    assert (match.start, match.label) == (1, "own")
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(docs_df, [Template("own", "Rules")])
