"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded as the element-wise
product of its letter vectors, each permuted by position, so distinct trigrams are nearly orthogonal.
A text vector is the sum of its trigram vectors, and a language prototype is the sum of its text
vectors. Each text is assigned the language whose prototype has the highest cosine similarity.

Trigram counts are log-scaled within a text (each doubling adds 1 to the weight), so a single
repeated word cannot dominate. Vectors are bit-packed, which turns multiplication into XOR.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from repeatbuyer.llm.batches import (
    bit_lengths,
    limit_arrow_batch_size,
    map_chunks,
    counts_to_offsets,
    chunk_slices,
)
from repeatbuyer.llm.columns import text_or_empty, with_struct_fields
from repeatbuyer.llm.words import GOLDEN_GAMMA, mix64

UNDETERMINED = "und"
DIMENSIONS = 2048

# Sanity check: more labels than there are written languages indicates the wrong label column.
MAX_LANGUAGES = 4000

_CODE_POINT_BITS = 21

# Maximum number of bits that can be summed without overflowing a uint8.
_ROWS_PER_SUM = 255


class LanguageProfiles(NamedTuple):
    """Language labels in alphabetical order, with an L2-normalised prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_profiles(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    dimensions: int = DIMENSIONS,
) -> LanguageProfiles:
    """Aggregate labelled texts into one prototype per language, without deduplicating them.

    Rows with a null label or no letters are ignored. The aggregation is linear, so trigram weights
    are summed first and each trigram is encoded only once per language.
    """
    if dimensions < 192 or dimensions % 64:
        raise ValueError("The dimensions must be a multiple of 64, and at least 192")
    limit_arrow_batch_size(docs.sparkSession)
    label = col(label_column).cast("string")
    vector_sums = (
        docs.filter(label.isNotNull())
        .select(label.alias("lang"), text_or_empty(text_column).alias("text"))
        .mapInArrow(_count_trigrams, "lang string, trigram bigint, weight bigint")
        .groupBy("lang", "trigram")
        .agg(F.sum("weight").alias("weight"))
        .mapInArrow(
            partial(_sum_language_vectors, dimensions),
            "lang string, axis bigint, value bigint",
        )
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
    )
    if len(vector_sums) > MAX_LANGUAGES * dimensions:
        raise ValueError(
            f"{label_column} holds more than {MAX_LANGUAGES} different languages"
        )
    vector_sums = vector_sums.sort_by([("lang", "ascending"), ("axis", "ascending")])
    prototypes = vector_sums["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(pc.unique(vector_sums["lang"]).to_pylist()), _l2_normalise(prototypes)
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its cosine similarity ``score``, clipped at 0.

    Predictions use the full text and no other column. If the text is null or has no letters, or if
    ``profiles`` is empty, the result is ``und`` with a score of 0. Ties are broken alphabetically.
    Rows are processed independently, so duplicates are preserved and empty input returns an empty
    DataFrame.
    """
    prediction = map_chunks(
        partial(_nearest_prototype, profiles),
        "struct<lang_pred: string, score: double>",
        text_or_empty(text_column),
    )
    return with_struct_fields(docs, prediction)


def text_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the weighted sum of each text's trigram vectors, or zeros if it has no letters."""
    row_indices, trigrams, weights = _weighted_trigrams(texts)
    unique_trigrams, inverse = np.unique(trigrams, return_inverse=True)
    packed_vectors = _encode_trigrams(unique_trigrams, dimensions)
    vector_indices = np.repeat(inverse, weights)
    total_weights = np.bincount(row_indices, weights, len(texts)).astype(np.int64)
    bit_counts = np.zeros((len(texts), dimensions), np.int32)
    for row_bit_counts, indices in zip(
        bit_counts, np.split(vector_indices, counts_to_offsets(total_weights)[1:-1])
    ):
        for offset in range(0, len(indices), _ROWS_PER_SUM):
            bits = np.unpackbits(
                packed_vectors.take(indices[offset : offset + _ROWS_PER_SUM], axis=0)
            )
            row_bit_counts += bits.reshape(-1, dimensions).sum(axis=0, dtype=np.uint8)
    return total_weights[:, None] - 2 * bit_counts


def _weighted_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed code points and weight of each distinct trigram in each row.

    A trigram is a lowercased letter or Unicode mark and its two neighbours, packed into one integer.
    All other characters are treated as the same separator.
    """
    has_letter = pc.match_substring_regex(texts, r"\pL")
    lowercased = pc.utf8_lower(pc.if_else(has_letter, texts, "")).to_pylist()
    code_points = np.frombuffer(
        f" {' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [0, *(p for p in unique_code_points if unicodedata.category(chr(p))[0] in "LM")]
    )
    code_point_to_id = np.zeros(unique_code_points[-1] + 1, np.uint64)
    code_point_to_id[alphabet] = np.arange(len(alphabet))
    letter_ids = code_point_to_id[code_points]
    base = np.uint64(len(alphabet))

    keys = np.repeat(
        np.arange(len(texts), dtype=np.uint64), [len(t) + 1 for t in lowercased]
    )[:-1]
    for position in range(3):
        keys *= base
        keys += letter_ids[position : position + len(keys)]
    keys, counts = np.unique(keys[letter_ids[1:-1] > 0], return_counts=True)
    trigrams = np.zeros(len(keys), np.int64)
    for position in range(3):
        keys, decoded_ids = np.divmod(keys, base)
        trigrams |= alphabet[decoded_ids.view(np.int64)] << position * _CODE_POINT_BITS
    return keys.view(np.int64), trigrams, bit_lengths(counts)


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit-packed vectors, rotating letter vectors 64 dimensions per position."""
    seed_offsets = GOLDEN_GAMMA * np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    packed_vectors = np.zeros((len(trigrams), len(seed_offsets)), np.uint64)
    for position in range(3):
        code_points = trigrams >> position * _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1
        alphabet, letter_ids = np.unique(code_points, return_inverse=True)
        letter_vectors = mix64(mix64(alphabet.view(np.uint64))[:, None] + seed_offsets)
        packed_vectors ^= np.roll(letter_vectors, position, axis=1)[letter_ids]
    return packed_vectors.view(np.uint8)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for chunk in chunk_slices(batch["text"]):
            row_indices, trigrams, weights = _weighted_trigrams(batch["text"][chunk])
            columns = {
                "lang": labels[chunk].take(row_indices),
                "trigram": trigrams,
                "weight": weights,
            }
            by_trigram = pa.table(columns).group_by(
                ["lang", "trigram"], use_threads=False
            )
            sums = by_trigram.aggregate([("weight", "sum")]).rename_columns(
                list(columns)
            )
            yield from sums.set_column(
                0, "lang", sums["lang"].cast(pa.string())
            ).to_batches()


def _sum_language_vectors(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums_by_lang = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            bits = np.unpackbits(
                _encode_trigrams(lang_batch["trigram"].to_numpy(), dimensions), axis=1
            )
            weights = lang_batch["weight"].to_numpy()
            vector_sum = weights.sum() - 2 * np.einsum("t,td->d", weights, bits)
            sums_by_lang[lang] = sums_by_lang.get(lang, 0) + vector_sum
    for lang, vector_sum in sums_by_lang.items():
        axes = np.arange(dimensions)
        yield pa.record_batch(
            {"lang": [lang] * dimensions, "axis": axes, "value": vector_sum}
        )


def _nearest_prototype(profiles: LanguageProfiles, texts: pa.Array) -> pa.Array:
    vectors = _l2_normalise(text_vectors(texts, profiles.prototypes.shape[1]))
    # Unlike matmul, einsum's summation order does not depend on the other rows in the batch.
    similarities = np.einsum("td,ld->tl", vectors, profiles.prototypes)
    undetermined_scores = np.where(vectors.any(axis=1), -np.inf, 0)
    similarities = np.column_stack([undetermined_scores, similarities])
    labels = pa.array([UNDETERMINED, *profiles.languages]).take(
        similarities.argmax(axis=1)
    )
    scores = pa.array(similarities.max(axis=1).clip(0, 1))
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
