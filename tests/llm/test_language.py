"""Tests for language identification."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repeatbuyer.llm import queries
from repeatbuyer.llm.language import identify_language, learn_profiles, text_vectors
from tests.builders import make_df
from tests.llm.corpus import (
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    read_rows,
)

LABELLED_SCHEMA = "lang string, text string"
SENTENCES = {
    "en": (
        "the weather was fine and they went out with the children",
        "then they were there",
    ),
    "de": (
        "das Wetter war sch\xf6n und sie gingen mit den Kindern",
        "sie sind nicht sch\xf6n",
    ),
    "ru": ("погода была хорошая и они пошли гулять", "ОНИ БЫЛИ ХОРОШИЕ"),
    "zh": ("今天天气很好他们出去散步了", "天气很好"),
}


def test_identifies_language_of_held_out_documents(spark, small_data):
    labels = {row[0]: row[2] for row in read_rows(small_data, "documents")}
    rows = queries.document_languages(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)


def test_held_out_documents_are_excluded_from_training(spark, data_with):
    held_out_id = next(i for i in range(9) if zlib.crc32(b"%d" % i) % 4 == 2)
    rows = [
        (held_out_id, "zzz", "secret", None, None),
        (None, "aaa", "known", None, None),
    ]
    predictions = queries.document_languages(spark, data_with(documents=rows)).collect()
    assert {row[:3] for row in predictions} == {
        (held_out_id, True, "known"),
        (None, False, "known"),
    }


def test_learns_any_script_and_marks_text_without_letters_undetermined(spark):
    examples = [(lang, train_text) for lang, (train_text, _) in SENTENCES.items()]
    examples += [(None, "x"), ("no", None), ("no", "1")]
    profiles = learn_profiles(make_df(spark, examples, LABELLED_SCHEMA))
    assert profiles.languages == tuple(sorted(SENTENCES))
    texts = [test_text for _, test_text in SENTENCES.values()] + [
        "they went " * 100_000
    ]
    texts_without_letters = [None, "", "12 + 3", "\u0301 \U0001f600"]
    result_df = identify_language(
        create_documents_df(spark, texts + texts_without_letters), profiles
    )
    predictions = collect_ordered_by_id(result_df, "lang_pred", "score")
    assert [lang for lang, _ in predictions[:5]] == [*SENTENCES, "en"]
    assert predictions[5:] == [("und", 0.0)] * 4


def test_ties_break_alphabetically_and_empty_profiles_yield_undetermined(spark):
    tied_profiles = learn_profiles(
        make_df(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    empty_profiles = learn_profiles(make_df(spark, [], LABELLED_SCHEMA))
    docs_df = create_documents_df(spark, ["same"])
    predictions = [
        identify_language(docs_df, profiles).first()[-2:]
        for profiles in (tied_profiles, empty_profiles)
    ]
    assert predictions == [("a", pytest.approx(1)), ("und", 0.0)]


def test_text_vectors_preserve_cosine_similarity_of_trigram_weights():
    def compute_trigram_weights(text):
        padded = f" {re.sub('[^a-z]', ' ', text)} "
        trigram_counts = Counter(
            padded[i - 1 : i + 2] for i, char in enumerate(padded) if char != " "
        )
        return Counter(
            {trigram: count.bit_length() for trigram, count in trigram_counts.items()}
        )

    texts = [
        generate_text(1, 900, "abcde"),
        generate_text(2, 700, "abcdefg"),
        "abc cab",
        "cba bac",
    ]
    vectors = text_vectors(pa.array(texts), 16_384).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for left, right in [(0, 1), (0, 2), (2, 3)]:
        a, b = compute_trigram_weights(texts[left]), compute_trigram_weights(
            texts[right]
        )
        norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
        exact_cosine = sum(a[key] * b[key] for key in a) / norm_product
        assert vectors[left] @ vectors[right] == pytest.approx(exact_cosine, abs=0.05)
