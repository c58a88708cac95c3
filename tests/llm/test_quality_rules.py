"""Tests for line-level cleaning and document quality filtering. All noisy texts are synthetic."""

import random
import re
from collections import Counter

from repeatbuyer.llm import queries
from repeatbuyer.llm.quality_rules import QualityRules, apply_quality_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_document_rows,
    create_documents_df,
    generate_text,
    read_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference(spark, tiny_data, data_with):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "b\n", "a\r\n", "\n", "#\t"]
    random_texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 8,
        "a " * 9,
        "so " * 100_000,
        generate_text(1, 100_000),
    ]
    rows = make_document_rows(texts) + read_rows(tiny_data, "documents")
    report = queries.line_quality(spark, data_with(documents=rows)).collect()
    assert_same_rows(
        [row[:7] for row in report],
        [reference_quality_metrics(*row[:2]) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in report)


def test_removes_failing_lines_and_preserves_passing_lines(spark):
    failing = {
        "Home | News | About us.": "navigation",
        "This site uses cookies.": "boilerplate",
        "win$$$ big### now.": "symbols",
        "BUY!! IT!! NOW!!": "exclaiming",
        "Read more": "unpunctuated",
    }
    passing = [
        "",
        'She said: "Is it 5% or more?"',
        "\u597d\u3002",
        "Either a | b holds.\r",
    ]
    text = "\n".join([*failing, *passing, generate_text(1, 60)])
    cleaned = apply_quality_rules(create_documents_df(spark, [text])).first()
    assert cleaned.removed_lines == list(enumerate(failing.values()))
    assert cleaned.clean_text == "\n".join([*passing, generate_text(1, 60)])
    assert cleaned.lost_chars == len("".join(failing).replace(" ", ""))
    assert cleaned.kept


def test_keeps_long_line_containing_boilerplate_phrase(spark):
    text = "Their privacy policy was discussed at length: " + generate_text(1, 30)
    assert (
        apply_quality_rules(create_documents_df(spark, [text])).first().clean_text
        == text
    )


def test_each_symbol_triggers_its_rule_and_boilerplate_is_limited_to_30_words(spark):
    rule_by_symbol = dict.fromkeys("|»›•·/>", "navigation") | dict.fromkeys(
        "#*$%&<", "symbols"
    )
    rule_by_symbol |= {"!!": "exclaiming", "??": "exclaiming"}
    expected = {
        f"a {symbol} b {symbol} c.": [(0, rule)]
        for symbol, rule in rule_by_symbol.items()
    }
    expected[" \tClick here" + " now." * 28 + " "] = [(0, "boilerplate")]
    expected[" \tClick here" + " now." * 29] = []
    result_df = apply_quality_rules(create_documents_df(spark, list(expected)))
    assert collect_ordered_by_id(result_df, "removed_lines") == list(expected.values())


def test_rejects_document_when_more_than_half_of_text_is_removed(spark):
    texts = ["Stay.\nabcde", "Stay.\nabcdef"]
    result_df = apply_quality_rules(
        create_documents_df(spark, texts), QualityRules(min_words=1)
    )
    assert collect_ordered_by_id(result_df, "kept") == [True, False]


def test_filter_results_agree_with_quality_labels(spark, small_data):
    result_df = queries.line_quality(spark, small_data).filter("n_words >= 20")
    rows = result_df.join(queries.read(spark, small_data, "labels"), "doc_id").collect()
    assert all(row.kept for row in rows if row.quality)
    assert sum(row.kept for row in rows if not row.quality) <= 0.005 * len(rows)
