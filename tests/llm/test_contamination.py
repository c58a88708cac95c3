"""Tests that winnowing finds exactly the same matches as brute-force n-gram comparison."""

import random

from repeatbuyer.llm import queries
from repeatbuyer.llm.contamination import find_contamination
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    sha256_hex,
    make_document_rows,
    create_documents_df,
    generate_text,
    read_rows,
    run_duckdb_query,
    split_words,
)

BENCHMARK_SCHEMA = queries.TABLES["benchmark"]


def reference_overlap(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split_words(item)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    ids = sorted(map(str, matched_ids - {None}))
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        len(ids),
        sha256_hex(",".join(ids)),
        is_contaminated,
    )


def test_finds_items_of_any_length_among_near_misses(spark, data_with):
    rng = random.Random(9)

    def generate_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "B,", "b", "\xe9"], [5, 3, 2, 1], k=n_words))

    items = [(length, generate_repetitive_text(length)) for length in range(5, 40)]
    items += [(length, " ".join("wxyz"[:length])) for length in range(5)]
    items += [
        (100, None),
        (None, generate_repetitive_text(9)),
        (7, generate_repetitive_text(20)),
        (101, "a " * 30),
        items[9],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "w x y z",
        "x y z w x",
        "a " * 3_000,
        *map(generate_repetitive_text, range(150)),
    ]
    texts += [
        f"{generate_repetitive_text(9)} {(item or '')[rng.randrange(9) :]}"
        for _, item in items * 3
    ]
    rows = make_document_rows(texts)
    data_dir = data_with(documents=rows, benchmark=items)
    report = queries.benchmark_overlap(spark, data_dir).collect()
    assert_same_rows(report, [reference_overlap(*row[:2], items) for row in rows])
    assert_same_rows(report, run_duckdb_query(data_dir, queries.BENCHMARK_OVERLAP_SQL))


def test_benchmark_overlap_matches_reference_sql(spark, small_data, data_with):
    tables = {name: read_rows(small_data, name) for name in ("documents", "benchmark")}
    data_dir = data_with(**tables)
    report = queries.benchmark_overlap(spark, data_dir).collect()
    assert_same_rows(report, run_duckdb_query(data_dir, queries.BENCHMARK_OVERLAP_SQL))
    assert any(row.contaminated for row in report)


def test_contamination_requires_13_gram_match_and_5_percent_overlap(spark):
    item_words = split_words(generate_text(1, 40))
    twelve_gram = " ".join(item_words[5:17])
    thirteen_gram = " ".join(item_words[5:18]).upper()
    texts = [
        twelve_gram,
        *(f"{generate_text(2, n - 13)} {thirteen_gram}" for n in (260, 261, 200_000)),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        make_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
    )
    assert collect_ordered_by_id(result_df, "n_hit", "contaminated") == [
        (0, False),
        (13, True),
        *[(13, False)] * 2,
    ]


def test_empty_benchmark_flags_no_contamination(spark):
    result_df = find_contamination(
        create_documents_df(spark, ["two words"]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_ordered_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]
