"""Split CSV files at record boundaries so that multiple tasks can read them in parallel.

Spark reads a multiline CSV file in a single task, because a newline at an arbitrary offset may
either end a record or be part of a quoted field. This module scans all blocks in parallel under
both assumptions, then chains the results to resolve each block's initial quote state and the
offset of its first record (the two-pass method of Ge et al., 2019).
"""

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    last,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote opens a quoted field only at the start of a field. In an unquoted field it is a literal.
QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:[^"]++|"")*+"'
_LITERAL_QUOTE_PATTERN = r'(?<=[^,\n])"'
_RECORD_RE = re.compile(
    rf'(?:[^"\n]++|{QUOTED_FIELD_PATTERN}|{_LITERAL_QUOTE_PATTERN})*+\n'.encode()
)
_HEADER_RE = re.compile(rb"(?:\r?\n)*+" + _RECORD_RE.pattern)
_BALANCED_QUOTES_RE = re.compile(
    f'(?:[^"]++|{QUOTED_FIELD_PATTERN}|{_LITERAL_QUOTE_PATTERN})*+'.encode()
)

_READ_BYTES = 4096
_BLOCK_SCAN_SCHEMA = (
    "line_start bigint, record_start_if_quoted bigint, "
    "ends_quoted boolean, ends_quoted_if_quoted boolean"
)


def split_files(
    files: DataFrame, uri: str, block_bytes: int, n_tasks: int
) -> DataFrame:
    """Return one row per record-aligned file split of about ``block_bytes`` bytes.

    ``files`` must contain ``file_name`` (relative to ``uri``) and ``bytes`` (the file size). The
    result adds each split's ``start`` and ``stop`` byte offsets.
    """
    offsets = sequence(lit(0), col("bytes") - 1, lit(block_bytes))
    blocks = files.withColumn("offset", explode(offsets)).repartition(n_tasks)
    scanned_blocks = blocks.mapInArrow(
        partial(_scan_blocks, uri, block_bytes),
        f"{blocks.schema.toDDL()}, {_BLOCK_SCAN_SCHEMA}",
    )
    # Each block preserves the incoming quote state, toggles it, or resets it to a fixed value.
    file_window = Window.partitionBy("file_name").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    n_toggles = count_if(expr("ends_quoted AND NOT ends_quoted_if_quoted")).over(
        preceding_window
    )
    reset_state = expr(
        "if(ends_quoted = ends_quoted_if_quoted, int(ends_quoted) + swaps, NULL)"
    )
    last_reset_state = zeroifnull(
        last(reset_state, ignorenulls=True).over(preceding_window)
    )
    starts_quoted = (last_reset_state + col("swaps")) % 2 == 1
    start = when(starts_quoted, col("record_start_if_quoted")).otherwise(
        col("line_start")
    )
    return (
        scanned_blocks.withColumn("swaps", n_toggles)
        .withColumn("start", start)
        .filter("start >= 0")
        .withColumn("stop", coalesce(lead("start").over(file_window), "bytes"))
        .select(*files.columns, "start", "stop")
    )


def read_header(source: pa.NativeFile) -> bytes:
    """Return the bytes from the start of the file through the first non-empty record."""
    read_size = _READ_BYTES
    while True:
        buffer = source.read_at(read_size, 0)
        header_match = _HEADER_RE.match(buffer)
        if header_match or len(buffer) == source.size():
            return header_match[0] if header_match else buffer
        read_size *= 2


def _scan_blocks(
    uri: str, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan each line-aligned block for its first record offset and final quote state.

    An offset of -1 means that no record starts in the block.
    """
    filesystem, root = fs.FileSystem.from_uri(uri)

    def scan_block(block: dict) -> dict:
        with filesystem.open_input_file(f"{root}/{block['file_name']}") as source:
            start, stop = (
                _find_line_start(source, block["offset"] + n) for n in (0, block_bytes)
            )
            data = source.read_at(stop - start, start)
        quoted_data = b'"' + data
        record_match = _RECORD_RE.match(quoted_data)
        return {
            "line_start": start,
            "record_start_if_quoted": (
                start + record_match.end() - 1 if record_match else -1
            ),
            "ends_quoted": not _BALANCED_QUOTES_RE.fullmatch(data),
            "ends_quoted_if_quoted": not _BALANCED_QUOTES_RE.fullmatch(quoted_data),
        }

    for batch in batches:
        scan_results = pa.RecordBatch.from_pylist(
            list(map(scan_block, batch.to_pylist()))
        )
        column_names = batch.column_names + scan_results.column_names
        yield pa.record_batch(batch.columns + scan_results.columns, column_names)


def _find_line_start(source: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, source.size(), _READ_BYTES):
        newline_index = source.read_at(_READ_BYTES, position).find(b"\n")
        if newline_index >= 0:
            return position + newline_index + 1
    return source.size()
