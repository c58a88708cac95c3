"""Classes of near duplicates, by banded BagMinHash signatures and exact multiset overlap.

Two texts are linked if the weighted Jaccard similarity of their bags of word shingles reaches a
threshold, and a class is whatever links connect. Exact copies are collapsed first. Texts that share
a band of their signatures are candidates; the default bands miss a pair at 0.8 once in 20 million.

A bucket of candidates can hold a third of the corpus, so its pairs are never listed. It is cut into
tiles, in which each class nominates only its most promising partners. Nominees are verified on the
texts, the classes merge, and buckets with a nominee left waiting nominate again with a larger
quota. This ends only when no class has had more candidates than its quota, so no link is lost.
Tiles repeat a text for each block that it must meet, which costs the square of a bucket's size. So
a bucket whose tiles would be crowded after the first merges is dispersed by rare shingles instead.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from repeatbuyer.llm.bag_minhash import parity_bitmaps, shingle_bags, minhash_signatures
from repeatbuyer.llm.batches import to_list_array, map_chunks
from repeatbuyer.llm.columns import (
    row_key,
    text_key,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from repeatbuyer.llm.components import connected_components
from repeatbuyer.llm.crowds import split_oversized_buckets
from repeatbuyer.llm.scratch import Store, materialise, working_tables
from repeatbuyer.llm.words import ngram_hashes
from repeatbuyer.operators.joins import broadcast_if_small, filter_by_keys

QUOTA_GROWTH = 16


class SimilarityConfig(NamedTuple):
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity for an edge.
        shingle_words: Number of words per shingle.
        bands, band_slots: Number of LSH bands per signature, and of slots per band.
        block_texts: Approximate number of texts per block. Each tile compares two blocks.
        crowd_texts: A bucket is oversized if its tiles would hold more than this many texts,
            counting replicas but excluding one copy of its main cluster.
        rare_texts: A shingle is rare if it occurs in at most this many texts of oversized buckets.

    The last three only affect how work is distributed; no value causes edges to be missed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4
    block_texts: int = 256
    crowd_texts: int = 2048
    rare_texts: int = 64


def near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest id in the row's cluster, and ``class_size``, its row count.

    Tokenization ignores punctuation and ASCII case. A text shorter than a shingle is treated as a
    single shingle, and a text with no words matches only its exact duplicates. Null text is treated
    as empty, and texts are never truncated. Identical rows count as duplicates. Ids may repeat or
    be null; ``class_id`` is null only if every id in the cluster is. Empty input returns no rows.
    """
    joined, entry_column, _ = _with_membership(docs, similarity, id_column, text_column)
    cluster_fields = struct(
        coalesce(f"{entry_column}.class_id", id_column).alias("class_id"),
        coalesce(f"{entry_column}.class_size", lit(1)).alias("class_size"),
    )
    return with_struct_fields(joined, cluster_fields).drop(entry_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_clusters`` cluster, with its columns unchanged.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text.
    """
    joined, entry_column, membership = _with_membership(
        docs, similarity, id_column, text_column
    )
    canonical = joined.filter(coalesce(f"{entry_column}.is_first", lit(True)))
    if membership.filter("is_first AND repeats > 1").isEmpty():
        return canonical.drop(entry_column)
    is_repeated = zeroifnull(f"{entry_column}.repeats") > 1
    deduplicated = canonical.filter(is_repeated).dropDuplicates([entry_column])
    return canonical.filter(~is_repeated).union(deduplicated).drop(entry_column)


def _with_membership(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, str, DataFrame]:
    """Return ``docs`` with a membership column, that column's name, and the membership table."""
    text = text_or_empty(text_column)
    key = row_key(id_column, text)
    keyed_docs = docs.select(
        key.alias("key"), col(id_column).alias("id"), text.alias("text")
    )
    sketch = map_chunks(
        partial(_sketch, similarity),
        "struct<size: bigint, buckets: array<bigint>, parity: binary>",
        col("text"),
    )
    with working_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = with_struct_fields(keyed_docs, sketch).withColumn(
            "text_key", text_key(col("text"))
        )
        sketches = store(sketches.drop("text"))
        texts = store(
            sketches.groupBy("text_key")
            .agg(
                F.count("*").alias("copies"),
                *(
                    first(name).alias(name)
                    for name in ("key", "size", "buckets", "parity")
                ),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        labels = _cluster_texts(texts, keyed_docs, similarity, store)
        membership = materialise(
            _build_membership(sketches, texts, labels, store), "duplicate-classes"
        )
    return *with_lookup(docs, key, membership), membership


def _cluster_texts(
    texts: DataFrame, keyed_docs: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the cluster ``label`` of each ``node`` that has at least one edge."""
    banded = texts.select("node", explode("buckets").alias("bucket"))
    buckets = store(
        banded.groupBy("bucket").agg(F.count("*").alias("n_rest")).filter("n_rest > 1")
    )
    members = store(filter_by_keys(banded, buckets, ["bucket"]))
    sketches = store(
        filter_by_keys(texts, members, ["node"]).select("key", "node", "size", "parity")
    )
    candidate_docs = keyed_docs.join(broadcast_if_small(sketches.drop("parity")), "key")
    node_texts = store(
        candidate_docs.select("node", "size", "text").dropDuplicates(["node"])
    )

    members = members.withColumn("label", col("node"))
    buckets = buckets.withColumns({"n_main": lit(0), "main": lit(None).cast("bigint")})
    edges = []
    for iteration in count():
        quota = QUOTA_GROWTH**iteration
        candidates = members.join(broadcast_if_small(buckets), "bucket")
        tiles = _tiles(candidates, similarity.block_texts, across_blocks=iteration > 0)
        tiles = tiles.join(broadcast_if_small(sketches.drop("key")), "node")
        pairs = _candidate_pairs(tiles, similarity.threshold, quota + 1)
        pairs = store(pairs) if iteration > 0 else pairs
        top_pairs = store(_top_candidates_per_cluster(pairs, quota))
        edges.append(store(_verify_pairs(top_pairs, node_texts, similarity)))
        labels = connected_components(reduce(DataFrame.union, edges), store)
        if iteration > 0:
            # Tiles emit one pair beyond the quota, which reveals whether unverified pairs remain.
            pending_pairs = pairs.join(
                broadcast_if_small(top_pairs), top_pairs.columns, "anti"
            )
            pending_buckets = store(pending_pairs.select("bucket").distinct())
            if pending_buckets.isEmpty():
                return labels
            candidates = filter_by_keys(candidates, pending_buckets, ["bucket"])
        members = candidates.drop("label").join(
            broadcast_if_small(labels), "node", "left"
        )
        members = store(
            members.select("bucket", "node", nvl("label", "node").alias("label"))
        )
        buckets = store(_multi_cluster_buckets(members, similarity.block_texts))
        if (
            iteration == 0
            and not buckets.filter(_is_oversized_bucket(similarity)).isEmpty()
        ):
            # The same texts skew buckets in many bands, so count their shingles once for all bands.
            has_multiple_blocks = sum(_block_counts(similarity.block_texts)) > 1
            oversized = buckets.filter(
                _is_oversized_bucket(similarity) | has_multiple_blocks
            ).select("bucket")
            members = store(
                _rebalance_buckets(members, oversized, node_texts, similarity, store)
            )
            buckets = store(_multi_cluster_buckets(members, similarity.block_texts))


def _is_oversized_bucket(similarity: SimilarityConfig) -> Column:
    rest_blocks, main_blocks = _block_counts(similarity.block_texts)
    n_tile_rows = col("n_rest") * (rest_blocks + main_blocks) + col("n_main") * (
        rest_blocks - 1
    )
    return n_tile_rows > similarity.crowd_texts


def _block_counts(block_texts: int) -> list[Column]:
    """Return a bucket's block counts for the texts outside and inside its main cluster."""
    return [ceil(col(name) / block_texts) for name in ("n_rest", "n_main")]


def _rebalance_buckets(
    members: DataFrame,
    oversized: DataFrame,
    node_texts: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Split the ``oversized`` buckets and return the members of all buckets."""
    oversized = broadcast_if_small(oversized)
    rebucketed = split_oversized_buckets(
        store(members.join(oversized, "bucket", "semi")),
        node_texts,
        similarity.threshold,
        similarity.shingle_words,
        similarity.rare_texts,
        store,
    )
    return members.join(oversized, "bucket", "anti").unionByName(rebucketed)


def _multi_cluster_buckets(members: DataFrame, block_texts: int) -> DataFrame:
    """Return buckets with multiple clusters. The largest is ``main`` if it fills a block."""
    is_main = col("largest") >= block_texts
    n_main = when(is_main, col("largest")).otherwise(0)
    return (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("total"),
            F.max("count").alias("largest"),
            max_by("label", "count").alias("label"),
        )
        .filter("total > largest")
        .select(
            "bucket",
            (col("total") - n_main).alias("n_rest"),
            n_main.alias("n_main"),
            when(is_main, col("label")).alias("main"),
        )
    )


def _tiles(candidates: DataFrame, block_texts: int, across_blocks: bool) -> DataFrame:
    """Hash-partition each bucket into blocks, and build a tile for each block pair to compare.

    The main cluster gets its own blocks, which need no comparison with each other. The first pass
    only compares within blocks, which is enough to merge most of a large group of duplicates.
    """
    rest_blocks, main_blocks = _block_counts(block_texts)
    in_main = col("label").eqNullSafe(col("main"))
    member_hash = xxhash64("bucket", "node")
    block = when(in_main, rest_blocks + pmod(member_hash, main_blocks))
    block = block.otherwise(pmod(member_hash, rest_blocks))
    n_paired_blocks = when(in_main, rest_blocks).otherwise(rest_blocks + main_blocks)
    paired_blocks = (
        sequence(lit(0), n_paired_blocks - 1) if across_blocks else array(block)
    )
    return candidates.select(
        "*", block.alias("block"), explode(paired_blocks).alias("other")
    ).select(
        "bucket",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "block",
        "node",
        "label",
    )


def _candidate_pairs(tiles: DataFrame, threshold: float, limit: int) -> DataFrame:
    """Return the top ``limit`` candidate pairs (a, b) per cluster and tile, with their bucket."""
    tile_keys = ["bucket", "low", "high"]
    schema = "label bigint, bound double, a bigint, b bigint, bucket bigint"
    return (
        tiles.select(*tile_keys, *_BucketMember._fields)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "size")
        .mapInArrow(partial(_select_candidates, threshold, limit), schema)
    )


def _top_candidates_per_cluster(pairs: DataFrame, quota: int) -> DataFrame:
    rank_window = Window.partitionBy("label").orderBy(
        desc("bound"), desc("a"), desc("b")
    )
    ranked = pairs.withColumn("rank", dense_rank().over(rank_window))
    return ranked.filter(col("rank") <= quota).select("label", "a", "b").distinct()


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""
    pairs = broadcast_if_small(pairs.select("label", "a", "b"))
    texts = node_texts.select("node", "text")
    left, right = (texts.toDF(side, f"text_{side}").join(pairs, side) for side in "ab")
    jaccard = map_chunks(
        partial(_weighted_jaccard, similarity), "double", col("text_a"), col("text_b")
    )
    return (
        left.join(right, pairs.columns)
        .filter(jaccard >= similarity.threshold)
        .select("a", "b")
    )


def _build_membership(
    sketches: DataFrame, texts: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Build the membership table, with one entry for each row key in a multi-row cluster."""
    duplicate_texts = store(
        texts.join(broadcast_if_small(labels), "node", "left")
        .filter("copies > 1 OR label IS NOT NULL")
        .select("text_key", nvl("label", "node").alias("label"))
    )
    members = sketches.join(broadcast_if_small(duplicate_texts), "text_key")
    members = store(
        members.groupBy("key", "id", "label").agg(F.count("*").alias("repeats"))
    )
    clusters = members.groupBy("label").agg(
        F.min("id").alias("class_id"),
        F.sum("repeats").alias("class_size"),
        min_by("key", struct(isnull("id"), "id", "key")).alias("first"),
    )
    return (
        members.join(broadcast_if_small(store(clusters)), "label")
        .withColumn("is_first", col("key") == col("first"))
        .drop("id", "first")
    )


def _sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    bags = shingle_bags(texts, similarity.shingle_words)
    sizes = bags.sizes()
    band_width = similarity.band_slots
    signatures = minhash_signatures(bags, similarity.bands * band_width)[sizes > 0]
    band_hashes = ngram_hashes(signatures.ravel(), band_width)[::band_width].view(
        np.int64
    )
    buckets = to_list_array(band_hashes, similarity.bands * (sizes > 0))
    fields = [pa.array(sizes), buckets, pa.array(parity_bitmaps(bags))]
    return pa.StructArray.from_arrays(fields, ["size", "buckets", "parity"])


def _weighted_jaccard(
    similarity: SimilarityConfig, left: pa.Array, right: pa.Array
) -> pa.Array:
    left_bags, right_bags = (
        shingle_bags(texts, similarity.shingle_words) for texts in (left, right)
    )
    intersection = left_bags.overlaps(right_bags)
    return pa.array(
        intersection / (left_bags.sizes() + right_bags.sizes() - intersection)
    )


class _BucketMember(NamedTuple):
    block: int
    node: int
    label: int
    size: int
    parity: bytes


def _select_candidates(
    threshold: float, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cluster's top pairs per tile. A pair belongs to its less frequent cluster."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer = []
    for (bucket, low, high), tile in groupby(rows, lambda row: row[:3]):
        members = [_BucketMember(*row[3:]) for row in tile]
        label_counts = Counter(member.label for member in members)
        pairs = defaultdict(list)
        for bound, left, right in _prefilter_pairs(members, threshold, low == high):
            _, label = min(
                (label_counts[left.label], left.label),
                (label_counts[right.label], right.label),
            )
            pairs[label].append((bound, *sorted((left.node, right.node)), bucket))
        buffer += [
            (label, *pair)
            for label in pairs
            for pair in heapq.nlargest(limit, pairs[label])
        ]
        if len(buffer) >= 10_000:
            yield _candidate_batch(buffer)
            buffer = []
    if buffer:
        yield _candidate_batch(buffer)


def _candidate_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*rows))), ["label", "bound", "a", "b", "bucket"]
    )


def _prefilter_pairs(
    members: list[_BucketMember], threshold: float, is_single_block: bool
) -> Iterator[tuple[float, _BucketMember, _BucketMember]]:
    """Yield cross-cluster pairs that pass the size and parity bitmap filters, with an upper bound
    on their similarity. ``members`` must be sorted by ascending size.
    """
    parities = [int.from_bytes(member.parity, "little") for member in members]
    for i, left in enumerate(members):
        parity, n_bytes = parities[i], len(left.parity)
        for j in reversed(range(i)):
            right = members[j]
            if right.size / left.size < threshold:
                break
            if right.label == left.label or (
                right.block == left.block and not is_single_block
            ):
                continue
            while n_bytes > len(right.parity):
                n_bytes //= 2
                parity = (parity >> 8 * n_bytes) ^ (parity & (1 << 8 * n_bytes) - 1)
            hamming_dist = (parity ^ parities[j]).bit_count()
            total_size = left.size + right.size
            if (
                bound := (total_size - hamming_dist) / (total_size + hamming_dist)
            ) >= threshold:
                yield bound, left, right
