"""Helpers for running NumPy code over text columns in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024**2

# Intermediate arrays are about 50x the size of the text, and are fastest when they fit in cache.
CHUNK_BYTES = 512 * 1024
ROW_BITS = 12
CHUNK_ROWS = 2**ROW_BITS


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless a limit is already set."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of a batch with about ``CHUNK_BYTES`` of text each. Rows are never split.

    Also accepts binary arrays and arrays of numeric lists.
    """
    if isinstance(texts, (pa.ListArray, pa.LargeListArray)):
        lengths = pc.list_value_length(texts)
        byte_width = texts.type.value_type.byte_width
    else:
        lengths, byte_width = pc.binary_length(texts), 1
    end_offsets = byte_width * np.cumsum(
        lengths.fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        max_offset = (end_offsets[start - 1] if start else 0) + CHUNK_BYTES
        stop = int(
            np.clip(
                np.searchsorted(end_offsets, max_offset, "right"),
                start + 1,
                start + CHUNK_ROWS,
            )
        )
        yield slice(start, stop)
        start = stop


def map_chunks(
    chunk_fn: Callable[..., pa.Array],
    result_type: str,
    text: Column,
    *other_columns: Column
) -> Column:
    """Apply ``chunk_fn`` as an Arrow UDF to chunks of a text column and any other columns."""
    limit_arrow_batch_size(SparkSession.active())

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            chunk_fn(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    compute_batch.__name__ = getattr(chunk_fn, "func", chunk_fn).__name__
    return arrow_udf(compute_batch, result_type)(text, *other_columns)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)
