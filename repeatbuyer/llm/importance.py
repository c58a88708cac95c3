"""Select documents similar to a target corpus by importance resampling (Xie et al., NeurIPS 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the target and raw models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, proportional to weight.

The models have a fixed size and the k-th key is found with histograms, so no text is ever shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log, pmod, xxhash64

from repeatbuyer.llm.batches import limit_arrow_batch_size, map_chunks, chunk_slices
from repeatbuyer.llm.columns import text_or_empty, with_struct_fields
from repeatbuyer.llm.scratch import working_tables
from repeatbuyer.llm.words import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    ngram_hashes,
    ngram_starts,
    tokenize,
)

BUCKETS = 2**16

_BINS_PER_PASS = 4096
_NOISE_STEPS = 2**52


def learn_log_ratios(
    target_docs: DataFrame,
    raw_docs: DataFrame,
    text_column: str = "text",
    buckets: int = BUCKETS,
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each n-gram hash bucket.

    Tokens are ASCII-lowercased words and runs of punctuation. The target model is smoothed towards
    the raw model, so an empty target gives log ratios of 0. Input rows are not deduplicated.
    """
    raw_counts, target_counts = (
        _count_ngrams(docs, text_column, buckets) for docs in (raw_docs, target_docs)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def importance_resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_grams``, ``log_weight``, ``gumbel_key`` and a ``selected`` flag for the top ``k`` keys.

    Texts are never truncated; null or empty text has a log weight of 0. The noise is derived from
    a hash of the seed, id and text, so the sample is deterministic across runs and partitionings.
    Ids may be null. Rows with the same id and text get the same key, and all rows tied with the
    k-th key are selected. If there are fewer than ``k`` rows, all are selected. Empty input returns
    an empty DataFrame.
    """
    text = text_or_empty(text_column)
    weights = map_chunks(
        partial(_compute_log_weights, log_ratios),
        "struct<n_grams: bigint, log_weight: double>",
        text,
    )
    row_hash = pmod(xxhash64(lit(seed), id_column, text), lit(_NOISE_STEPS))
    gumbel_noise = -log(-log((row_hash + 0.5) / _NOISE_STEPS))
    keyed_df = with_struct_fields(docs, weights).withColumn(
        "gumbel_key", col("log_weight") + gumbel_noise
    )
    with working_tables(docs.sparkSession, "gumbel-keys") as materialise:
        cutoff = kth_largest(
            materialise(keyed_df.select(col("gumbel_key").alias("value"))), k
        )
    return keyed_df.withColumn("selected", col("gumbel_key") >= cutoff)


def kth_largest(values_df: DataFrame, k: int) -> float:
    """Return the exact k-th largest ``value`` in a materialised DataFrame of finite values.

    Returns ``inf`` if ``k`` is less than 1, or ``-inf`` if it exceeds the number of values.

    Each pass builds an equal-width histogram of the remaining range and narrows the search to the
    bin containing the k-th value. Only a few passes are needed, regardless of the number of ties.
    """
    low, high, total_count = values_df.agg(
        F.min("value"), F.max("value"), count("value")
    ).first()
    if not 1 <= k <= total_count:
        return np.inf if k < 1 else -np.inf
    while low < high:
        histogram_df = (
            values_df.filter(col("value").between(low, high))
            .groupBy(floor((col("value") - low) / (high - low) * _BINS_PER_PASS))
            .agg(F.min("value"), F.max("value"), count("*"))
        )
        for _, low, high, bin_count in sorted(histogram_df.collect(), reverse=True):
            if k <= bin_count:
                break
            k -= bin_count
    return low


def _count_ngrams(docs: DataFrame, text_column: str, buckets: int) -> np.ndarray:
    limit_arrow_batch_size(docs.sparkSession)
    bucket_counts = (
        docs.select(text_or_empty(text_column).alias("text"))
        .mapInArrow(partial(_partition_counts, buckets), "bucket bigint, n bigint")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), buckets
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    tokens = tokenize(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    token_hashes = tokens.hashes()
    row_arrays, hash_arrays = [], []
    for ngram_size in (1, 2):
        row_indices, starts = ngram_starts(tokens.counts, ngram_size)
        row_arrays.append(row_indices)
        hash_arrays.append(ngram_hashes(token_hashes, ngram_size)[starts])
    return np.concatenate(row_arrays), (
        np.concatenate(hash_arrays) % np.uint64(buckets)
    ).view(np.int64)


def _partition_counts(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            counts += np.bincount(
                _hash_ngrams(batch["text"][chunk], buckets)[1], minlength=buckets
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _compute_log_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    row_indices, bucket_ids = _hash_ngrams(texts, len(log_ratios))
    n_grams = pa.array(np.bincount(row_indices, minlength=len(texts)))
    log_weight = pa.array(
        np.bincount(row_indices, log_ratios[bucket_ids], len(texts)), pa.float64()
    )
    return pa.StructArray.from_arrays([n_grams, log_weight], ["n_grams", "log_weight"])
