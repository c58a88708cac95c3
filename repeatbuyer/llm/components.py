"""Connected components of arbitrarily large graphs, using iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from repeatbuyer.llm.scratch import Store

# One task can process this many edges in a second, using tens of megabytes of memory.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, store: Store, task_links: int = MAX_EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` in the materialised ``edges`` (a, b) to a ``label`` node in its component.

    Uses random-mate contraction: nodes are randomly marked head or tail, and each tail merges into
    an adjacent head. This removes at least a quarter of the nodes on any topology, without
    collecting adjacency lists. It repeats until at most ``task_links`` edges remain for one task.
    """
    if edges.count() <= task_links:
        return store(
            edges.coalesce(1).mapInArrow(
                _label_local_components, "node bigint, label bigint"
            )
        )

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "head")
    node_hash, neighbour_hash = (
        xxhash64(column, lit(level)) for column in symmetric_edges.columns
    )
    merge_candidates = symmetric_edges.filter((node_hash < 0) & (neighbour_hash >= 0))
    merges = store(merge_candidates.groupBy("node").agg(F.min("head").alias("head")))

    def apply_merges(df: DataFrame, node_column: str) -> DataFrame:
        joined_df = df.join(merges.toDF(node_column, "head"), node_column, "left")
        return joined_df.withColumn(node_column, coalesce("head", node_column)).drop(
            "head"
        )

    contracted_edges = apply_merges(apply_merges(edges, "a"), "b").filter("a != b")
    remaining_edges = contracted_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    labels = connected_components(store(remaining_edges), store, task_links, level + 1)
    nodes = apply_merges(
        symmetric_edges.select("node").distinct().withColumn("into", col("node")),
        "into",
    )
    labelled_nodes = nodes.join(labels.toDF("into", "label"), "into", "left")
    return store(
        labelled_nodes.select("node", coalesce("label", "into").alias("label"))
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.empty((0, 2), np.int64),
        *(batch.to_tensor().to_numpy() for batch in batches),
    ]
    nodes, endpoints = np.unique(np.vstack(edge_arrays).ravel(), return_inverse=True)
    a, b = endpoints[::2], endpoints[1::2]
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})
