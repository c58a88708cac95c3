"""Tests for near-duplicate clustering against a brute-force, all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from repeatbuyer.llm import queries
from repeatbuyer.llm.bag_minhash import Bags, shingle_bags, minhash_signatures
from repeatbuyer.llm.components import connected_components
from repeatbuyer.llm.crowds import split_oversized_buckets
from repeatbuyer.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from repeatbuyer.llm.scratch import working_tables
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    read_rows,
    split_words,
)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def reference_duplicate_classes(texts):
    """Return the cluster ID and cluster size for each text, in input order."""

    def count_shingles(words):
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    def is_duplicate_pair(a, b):
        overlap = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        is_similar = overlap and 5 * overlap >= 4 * (
            bags[a].total() + bags[b].total() - overlap
        )
        return is_similar or (texts[a] or "") == (texts[b] or "")

    bags = [count_shingles(split_words(text)) for text in texts]
    doc_ids = range(len(texts))
    labels = reference_connected_components(
        doc_ids, (p for p in combinations(doc_ids, 2) if is_duplicate_pair(*p))
    )
    sizes = Counter(labels.values())
    return [(label, sizes[label]) for label in labels.values()]


def mutate_text(rng, text, n_changes):
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3, 5, 1], [7, 4, 1]),
        ([10**9, 6], [7 * 10**8, 10**8]),
    ],
)
def test_signature_agreement_estimates_weighted_jaccard(one, other):
    weights = np.array([one, other] * 300)
    bag_idx, element_idx = np.nonzero(weights)
    elements = np.random.default_rng(0).integers(
        2**52, size=weights.shape, dtype=np.uint64
    )
    signatures = minhash_signatures(
        Bags(
            bag_idx,
            elements[bag_idx // 2, element_idx],
            weights[bag_idx, element_idx],
            len(weights),
        ),
        128,
    )
    jaccard = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
    assert agreement.var() == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.3)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        generate_text(1, 50),
        "so " * 900,
        None,
        "two words",
        generate_text(2, 20_000),
    ]
    batch_signatures = minhash_signatures(shingle_bags(pa.array(texts), 5), 128)
    for text, expected in zip(texts, batch_signatures):
        assert (
            minhash_signatures(shingle_bags(pa.array([text], pa.string()), 5), 128)
            == expected
        ).all()


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_texts=8),
        SimilarityConfig(block_texts=4, crowd_texts=1, rare_texts=9),
    ],
    ids=["whole buckets", "tiles", "crowds"],
)
def test_clusters_match_reference_for_variants_chains_and_shared_passages(
    spark, similarity
):
    rng = random.Random(11)
    variants = [
        mutate_text(rng, generate_text(1, 120), rng.randint(1, 4)) for _ in range(120)
    ]
    chain = [generate_text(2, 100)]
    for _ in range(40):
        chain.append(mutate_text(rng, chain[-1], rng.choice([2, 2, 2, 3])))
    shared_prefix_texts = [
        f"{generate_text(3, 200)} {generate_text(seed, rng.randint(22, 34))}"
        for seed in range(10, 90)
    ]
    repetitive_texts = ["la di da " * n for n in (20, 24, 40)]
    texts = [
        *variants,
        *chain,
        *shared_prefix_texts,
        *repetitive_texts,
        *variants[:9],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["Two words", "two, words"]
    rng.shuffle(texts)
    clusters_df = near_duplicate_clusters(create_documents_df(spark, texts), similarity)
    assert collect_ordered_by_id(
        clusters_df, "class_id", "class_size"
    ) == reference_duplicate_classes(texts)


def get_pairs_after_bucket_split(spark, texts):
    """Put all texts in one bucket, split it, and return the pairs that still share a bucket."""
    rows = [(node, len(split_words(text)) - 4, text) for node, text in enumerate(texts)]
    with working_tables(spark, "crowd") as materialize:
        texts_df = materialize(
            make_df(spark, rows, "node bigint, size bigint, text string")
        )
        members_df = texts_df.selectExpr("-1L AS bucket", "node", "node AS label")
        split_pdf = split_oversized_buckets(
            members_df, texts_df, 0.8, 5, 4, materialize
        ).toPandas()
    return {
        p
        for _, group in split_pdf.groupby("bucket")
        for p in combinations(sorted(group.node), 2)
    }


def test_bucket_split_prunes_pairs_that_only_share_a_passage(spark):
    texts = [
        f"{generate_text(1, 104)} {seed} {generate_text(seed, 12 + seed % 80)}"
        for seed in range(2, 500)
    ]
    assert get_pairs_after_bucket_split(spark, [f"{texts[60]} more", *texts]) == {
        (0, 61)
    }


def test_bucket_split_keeps_pairs_whose_shared_passage_meets_threshold(spark):
    suffixes = [
        generate_text(2, 25),
        generate_text(3, 26),
        *(generate_text(seed, 50) for seed in range(4, 20)),
    ]
    texts = [
        generate_text(1, 104),
        *(f"{generate_text(1, 104)} {suffix}" for suffix in suffixes),
    ]
    assert get_pairs_after_bucket_split(spark, texts) == {(0, 1)}


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words_a = split_words(generate_text(1, 104))
    words_b = split_words(generate_text(2, 104))
    long_text = generate_text(3, 60_000)
    texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    texts += [
        long_text,
        f"{long_text} {generate_text(4, 9_000)}",
        f"{long_text} {generate_text(5, 20_000)}",
    ]
    clusters_df = near_duplicate_clusters(create_documents_df(spark, texts))
    assert collect_ordered_by_id(clusters_df, "class_id") == [0, 0, 2, 3, 4, 4, 6]


def test_duplicate_classes_matches_reference_on_generated_documents(spark, tiny_data):
    texts = [row[1] for row in sorted(read_rows(tiny_data, "documents"))]
    clusters = collect_ordered_by_id(
        queries.duplicate_classes(spark, tiny_data), "class_id", "class_size"
    )
    assert clusters == reference_duplicate_classes(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 60) for seed in range(3))
    rows = [(2, a), (2, a), (None, a), (3, f"{a} more"), (2, b), (None, c), (None, c)]
    rows += [(8, ""), (7, None)]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id bigint, text string")
    )
    assert_same_rows(deduplicated_df, [(2, a), (2, b), (None, c), (7, None)])


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(12)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    with working_tables(spark, "graph") as materialize:
        edges_df = materialize(make_df(spark, edges, "a bigint, b bigint"))
        labels = dict(
            connected_components(edges_df, materialize, task_links=100).collect()
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {node: expected[label] for node, label in labels.items()} == expected
    assert len(set(labels.values())) == len(set(expected.values()))


def test_multi_block_bucket_is_split_before_tiling_replicates_rows(spark, tiled_texts):
    texts = [
        f"{generate_text(1, 104)} {seed} {generate_text(seed, 30)}"
        for seed in range(2, 2_000)
    ]
    clusters_df = near_duplicate_clusters(
        create_documents_df(spark, [*texts, f"{texts[7]} more"])
    )
    assert collect_ordered_by_id(clusters_df, "class_id") == [*range(len(texts)), 7]
    assert sum(tiled_texts) < SimilarityConfig().bands * len(texts) / 2
