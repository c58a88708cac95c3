"""Tests for importance resampling."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from repeatbuyer.llm import queries
from repeatbuyer.llm.importance import (
    importance_resample,
    kth_largest,
    learn_log_ratios,
)
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
)


def extract_ngrams(text):
    lowered = (text or "").encode().lower().decode()
    tokens = re.findall(r"[a-z0-9\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+", lowered)
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_match_likelihood_ratios_of_unhashed_models(spark):
    target = ["The cat sat.", "The cat ran, the cat sat."]
    raw = [*target, "buy!!! now!!!", "the " * 50_000, *EDGE_CASE_TEXTS]
    buckets = 2**20
    target_counts, raw_counts = (
        Counter(g for text in corpus for g in extract_ngrams(text))
        for corpus in (target, raw)
    )

    def log_ratio(ngram):
        raw_probability = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
        return math.log(
            (target_counts[ngram] / raw_probability + buckets)
            / (target_counts.total() + buckets)
        )

    log_ratios = learn_log_ratios(
        create_documents_df(spark, target),
        create_documents_df(spark, raw),
        buckets=buckets,
    )
    weighted_df = importance_resample(create_documents_df(spark, raw), log_ratios, 1)
    n_grams, log_weights = zip(
        *collect_ordered_by_id(weighted_df, "n_grams", "log_weight")
    )
    assert list(n_grams) == [len(extract_ngrams(text)) for text in raw]
    expected = [sum(map(log_ratio, extract_ngrams(text))) for text in raw]
    assert log_weights == pytest.approx(expected, abs=1e-6)


def test_sampling_is_proportional_to_weights_and_independent_of_partitioning(spark):
    docs_df = create_documents_df(spark, ["word", ""] * 10_000)
    log_ratios_3x = np.full(8, math.log(3))
    samples = [
        collect_ordered_by_id(
            importance_resample(df, log_ratios_3x, 600).where("selected"), "doc_id"
        )
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 600
    assert sum(doc_id % 2 == 0 for doc_id in samples[0]) == pytest.approx(450, abs=40)


def test_selects_unseen_documents_similar_to_target(spark):
    def generate_texts(letters, seeds):
        return [generate_text(seed, 80, letters) for seed in seeds]

    raw_df = create_documents_df(
        spark, generate_texts("ab", range(30)) + generate_texts("xy", range(70))
    )
    log_ratios = learn_log_ratios(
        create_documents_df(spark, generate_texts("ab", range(100, 400))), raw_df
    )
    assert (
        collect_ordered_by_id(importance_resample(raw_df, log_ratios, 30), "selected")
        == [True] * 30 + [False] * 70
    )


def test_empty_target_yields_zero_log_ratios(spark):
    log_ratios = learn_log_ratios(
        create_documents_df(spark, []), create_documents_df(spark, ["some text"])
    )
    assert np.abs(log_ratios).max() < 1e-12


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(4)
    values = [
        -1e12,
        1e9,
        *[0.5] * 500,
        *(0.5 + rng.random() * 1e-9 for _ in range(500)),
    ]
    values_df = make_df(spark, [(value,) for value in values], "value double")
    ranked = [math.inf, *sorted(values, reverse=True), -math.inf]
    for k in (0, 1, 250, 700, len(values), len(values) + 1):
        assert kth_largest(values_df, k) == ranked[k]


def test_sample_includes_high_quality_and_excludes_low_quality_documents(spark):
    # Smaller scale factors have too few labelled documents, leaving most target model buckets nearly empty.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    sample_df = queries.importance_sample(spark, data_dir)
    labelled_pdf = sample_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    selection_rates = (
        labelled_pdf.query("toxic == 0").groupby("quality")["selected"].mean()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.05
