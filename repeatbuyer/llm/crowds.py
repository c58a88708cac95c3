"""Splitting of oversized LSH buckets caused by boilerplate shared between dissimilar texts.

A template or long notice gives the same band hash to a fixed fraction of the texts that contain it,
and comparing them pairwise would take quadratic time. Prefix filtering (Xiao, Wang, Lin and Yu,
WWW 2008) avoids this without losing any matches. With rare shingles sorted first, the overlap of
two texts is bounded by the remaining weight of either one from their first shared shingle onwards.

- If that shingle is rare, it must be in the prefix of both texts. Each rare prefix shingle
  therefore becomes a new, small bucket.
- If it is common, the overlap consists only of common shingles. A text stays in an oversized bucket
  only if its common shingles could reach the threshold, given the bucket's minimum rare weight.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline_outer,
    when,
    zeroifnull,
)

from repeatbuyer.llm.bag_minhash import shingle_bags
from repeatbuyer.llm.batches import to_list_array, map_chunks
from repeatbuyer.llm.scratch import Store
from repeatbuyer.operators.joins import broadcast_if_small


def split_oversized_buckets(
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    max_doc_freq: int,
    store: Store,
) -> DataFrame:
    """Rebucket ``members`` (bucket, node, label) so similar texts that shared a bucket still do.

    Both ``members`` and ``texts`` (node, size, text) must be materialised. A shingle is rare if it
    occurs in at most ``max_doc_freq`` members.
    """
    nodes = store(members.select("node", "label").distinct())
    member_texts = texts.join(broadcast_if_small(nodes), "node")
    rare_shingles = _rare_shingles(member_texts, shingle_words, max_doc_freq, store)

    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("shingle")
    )
    is_in_prefix = (col("size") - col("before")) / col("size") >= threshold
    node_stats = store(
        rare_shingles.withColumn("before", cumulative_weight - col("weight"))
        .groupBy("node", "label")
        .agg(
            F.sum("weight").alias("rare"),
            collect_list(when(is_in_prefix, col("shingle"))).alias("early"),
        )
    )
    prefix_members = node_stats.select(
        explode("early").alias("bucket"), "node", "label"
    )

    weighted_members = store(
        member_texts.join(node_stats.select("node", "rare"), "node", "left")
        .select("node", "size", zeroifnull("rare").alias("rare"))
        .join(members, "node")
    )
    min_rare_weights = store(
        weighted_members.groupBy("bucket").agg(F.min("rare").alias("least_rare"))
    )
    max_similarity = (col("size") - col("rare")) / (col("size") + col("least_rare"))
    retained_members = weighted_members.join(
        broadcast_if_small(min_rare_weights), "bucket"
    ).filter(max_similarity >= threshold)
    return prefix_members.union(retained_members.select("bucket", "node", "label"))


def _rare_shingles(
    texts: DataFrame, shingle_words: int, max_doc_freq: int, store: Store
) -> DataFrame:
    """Return one row per text and ``shingle``, for shingles in at most ``max_doc_freq`` texts."""
    bag = map_chunks(
        partial(_shingle_bag_lists, shingle_words),
        "array<struct<shingle: bigint, weight: bigint>>",
        col("text"),
    )
    shingles = texts.select("*", inline_outer(bag)).drop("text")
    common_shingles = store(
        shingles.groupBy("shingle")
        .count()
        .filter(col("count") > max_doc_freq)
        .drop("count")
    )
    return shingles.join(broadcast_if_small(common_shingles), "shingle", "anti")


def _shingle_bag_lists(shingle_words: int, texts: pa.Array) -> pa.Array:
    bags = shingle_bags(texts, shingle_words)
    fields = [pa.array(bags.element.view(np.int64)), pa.array(bags.weight)]
    entries = pa.StructArray.from_arrays(fields, ["shingle", "weight"])
    return to_list_array(entries, np.bincount(bags.bag, minlength=len(texts)))
