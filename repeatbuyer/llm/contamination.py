"""Benchmark contamination detection for training documents, using winnowing.

Winnowing keeps only the minimum k-gram hash in each window of words (Schleimer, Wilkerson and
Aiken, SIGMOD 2003). Identical windows have the same minimum, so a document and an item that share a
window always share a fingerprint, although fewer than a third of all k-grams are joined. Each hit
is then extended to a full window and verified word by word, which rules out hash collisions.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode_outer,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
)

from repeatbuyer.llm.batches import to_list_array, map_chunks
from repeatbuyer.llm.columns import (
    ascii_lower,
    row_key,
    text_or_empty,
    with_struct_fields,
    with_lookup,
)
from repeatbuyer.llm.scratch import materialise, working_tables
from repeatbuyer.llm.words import (
    WORD_PATTERN,
    ngram_hashes,
    ngram_starts,
    truncate_hashes,
    count_row_hashes,
    tokenize,
)
from repeatbuyer.operators.joins import broadcast_if_small

# The k-gram length as a fraction of the window. Shorter k-grams give fewer fingerprints, but more
# false positive hits.
NGRAM_SPAN_RATIO = 0.6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Check each document for overlap with windows of the ``benchmark`` items (item_id, text).

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter.
    Matching ignores punctuation and ASCII case. Adds the columns ``n_words``; ``n_hit``, the number
    of words covered by matching windows; ``item_ids``, the distinct ids of matched items, sorted as
    strings; and ``contaminated``, true if there are hits in at least ``min_percent`` of the words.

    Null or empty text has no words, and texts are never truncated. An item with a null id counts
    towards ``n_hit`` but is not listed. Duplicate documents are each checked, duplicate items count
    once, and document ids may be null or duplicated. An empty benchmark flags no documents.
    """
    text = text_or_empty(text_column)
    join_key = row_key(id_column, text)
    with working_tables(docs.sparkSession, "contamination") as store:
        items = store(_prepare_benchmark_items(benchmark, window_words))
        spans = [row.span for row in items.select("span").distinct().collect()] or [
            window_words
        ]
        fingerprint_dfs = (
            items.filter(col("span") == span).select(
                "item", _fingerprints(col("text"), [span])
            )
            for span in spans
        )
        hits = (
            docs.select(join_key.alias("key"), text.alias("text"))
            .select("key", _fingerprints(col("text"), spans))
            .join(
                broadcast_if_small(store(reduce(DataFrame.union, fingerprint_dfs))),
                "fingerprint",
            )
            .groupBy("key", "item")
            .agg(collect_set("fingerprint").alias("fingerprints"))
            .join(broadcast_if_small(items), "item")
            .groupBy("key")
            .agg(
                collect_list(struct("item_id", "text", "span", "fingerprints")).alias(
                    "items"
                )
            )
        )
        joined_df, hits_column = with_lookup(
            docs, join_key, materialise(hits, "benchmark-hits")
        )
    overlap = map_chunks(
        partial(_extend_hits, window_words),
        "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>>",
        text,
        col(f"{hits_column}.items"),
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
    return (
        with_struct_fields(joined_df, overlap)
        .drop(hits_column)
        .withColumn("contaminated", is_contaminated)
    )


def _prepare_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Deduplicate the items and add a surrogate key and a ``span``, the winnowing window size.

    For an item shorter than a window, the span is its word count rounded down to a power of two,
    because the documents must be winnowed once per distinct span.
    """
    n_words = regexp_count(ascii_lower(col("text")), lit(WORD_PATTERN))
    rounded_span = F.pow(2, F.length(F.bin(n_words)) - 1).cast("int")
    return (
        benchmark.select(
            col("item_id").cast("string"), text_or_empty("text").alias("text")
        )
        .distinct()
        .filter(n_words > 0)
        .withColumn(
            "span", when(n_words < window_words, rounded_span).otherwise(window_words)
        )
        .withColumn("item", monotonically_increasing_id())
    )


def _fingerprints(text: Column, spans: Sequence[int]) -> Column:
    fingerprints = map_chunks(partial(_winnow, spans), "array<bigint>", text)
    return explode_outer(fingerprints).alias("fingerprint")


def _winnow(spans: Sequence[int], texts: pa.Array) -> pa.Array:
    """Return the distinct fingerprints of each text."""
    tokens = tokenize(texts)
    hashes = tokens.hashes()
    text_indices, selected_hashes = [], []
    for span in spans:
        text_idx, starts = ngram_starts(tokens.counts, span)
        minima = _window_minima(hashes, span)[starts]
        is_new = np.ones(len(text_idx), bool)
        is_new[1:] = (minima[1:] != minima[:-1]) | (text_idx[1:] != text_idx[:-1])
        text_indices.append(text_idx[is_new])
        selected_hashes.append(minima[is_new])
    text_idx, fingerprints, _ = count_row_hashes(
        np.concatenate(text_indices), np.concatenate(selected_hashes)
    )
    return to_list_array(
        fingerprints.view(np.int64), np.bincount(text_idx, minlength=len(texts))
    )


def _window_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the minimum k-gram hash of each ``span``-word window, indexed by start position."""
    ngram_size = math.ceil(NGRAM_SPAN_RATIO * span)
    ngrams = ngram_hashes(hashes, ngram_size)
    n_windows = max(len(hashes) - span + 1, 0)
    return reduce(
        np.minimum, (ngrams[i : i + n_windows] for i in range(span - ngram_size + 1))
    )


def _extend_hits(window_words: int, texts: pa.Array, hits: pa.Array) -> pa.Array:
    tokens = tokenize(texts)
    n_hit = np.zeros(len(texts), np.int64)
    item_ids = [[]] * len(texts)
    for row, items in enumerate(hits.to_pylist()):
        if items:
            n_hit[row], item_ids[row] = _measure_overlap(
                texts[row : row + 1], items, window_words
            )
    fields = [
        pa.array(tokens.counts),
        pa.array(n_hit),
        pa.array(item_ids, pa.list_(pa.string())),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_hit", "item_ids"])


def _measure_overlap(
    text: pa.Array, items: list[dict], window_words: int
) -> tuple[int, list[str]]:
    """Return the number of words in one text covered by item windows, and the matched item ids."""
    tokens = tokenize(text)
    words, hashes = tokens.words(), tokens.hashes()
    minima = {
        span: _window_minima(hashes, span) for span in {item["span"] for item in items}
    }
    is_hit = np.zeros(len(words), bool)
    matched_ids = set()
    for item in items:
        item_words = tokenize(pa.array([item["text"]])).words()
        length = min(len(item_words), window_words)
        windows = {
            item_words[pos : pos + length]
            for pos in range(len(item_words) - length + 1)
        }
        fingerprints = truncate_hashes(minima[item["span"]]).view(np.int64)
        for pos in np.flatnonzero(np.isin(fingerprints, item["fingerprints"])).tolist():
            if words[pos : pos + length] in windows:
                is_hit[pos : pos + length] = True
                matched_ids.add(item["item_id"])
    return is_hit.sum(), sorted(matched_ids - {None})
