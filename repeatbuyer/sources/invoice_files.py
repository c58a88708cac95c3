"""Read delivered invoice files: Latin-1 CSV or ``.xlsx``, each with its own header.

Spark's CSV reader applies one positional mapping to all files, so it would misalign a file with a
different column order. It also cannot distinguish a carriage return inside a field from a line
ending. Instead, tasks read the raw bytes of the files in a manifest, and SQL expressions parse them
into records and string fields. Each piece of a file carries the column positions from its header,
so records are never shuffled or joined.
"""

import posixpath
import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, islice
from typing import NamedTuple
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    expr,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from repeatbuyer.functions.dates import from_micros
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.csv_pieces import (
    QUOTED_FIELD_PATTERN,
    split_files,
    read_header,
)
from repeatbuyer.sources.deliveries import is_hidden, list_files
from repeatbuyer.sources.folders import Folder
from repeatbuyer.sources.schemas import SOURCE_COLUMNS
from repeatbuyer.sources.workbooks import WORKBOOK_SUFFIX, read_sheet_rows

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_REPORT_SCHEMA = "file_name string, status string, missing_columns string"

# Larger files are read in pieces of about this size to bound task memory.
PIECE_BYTES = 8 * 1024**2

_BYTES_PER_TASK = 256 * 1024**2
_FILES_PER_TASK = 2_000
_ROWS_PER_BATCH = 10_000
_DATE_COLUMN = "InvoiceDate"
_ENCODING = "ISO-8859-1"

# A record ends at an unquoted LF or CRLF, and a field ends at an unquoted comma.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_FIELD_PATTERN = f"((?:{QUOTED_FIELD_PATTERN})?+[^,]*+),"

_FILE_METADATA_COLUMNS = ["file_name", "landed", "positions"]


class InvoiceFiles(NamedTuple):
    """The result of reading a set of delivered files.

    Attributes:
        report: One row per ``file_name`` with its ``status``: ``accepted``, ``hidden``, ``empty``,
            ``other_format``, ``unreadable`` (an invalid workbook) or ``missing_columns``, in which
            case the ``missing_columns`` column lists them.
        located: The ``records`` with their location in the file: the ``piece``, the 1-based
            position in it (``place``) and a last-record flag (``ends_piece``). Pieces sort in file
            order.
        n_files: The number of non-hidden files.
    """

    report: DataFrame
    located: DataFrame
    n_files: int

    @property
    def records(self) -> DataFrame:
        """One row per data record of the accepted files.

        The columns are ``file_name``, the eight source columns as strings, and ``loaded_at``, the
        file's arrival time in UTC. Missing trailing fields are null; extra fields are ignored.
        """
        return self.located.drop("piece", "place", "ends_piece")


def read_invoice_folder(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    piece_bytes: int = PIECE_BYTES,
) -> InvoiceFiles:
    """Read all files in a folder recursively, or a single file if the path points to one."""
    parent, file_name = (
        posixpath.split(folder) if Folder(spark, folder).is_file() else (folder, "")
    )
    parent = parent or "."
    return read_invoice_files(
        list_files(spark, parent, file_name), parent, settings, piece_bytes
    )


def read_invoice_files(
    manifest: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    piece_bytes: int = PIECE_BYTES,
) -> InvoiceFiles:
    """Read the files listed in ``manifest`` from ``folder``."""
    uri = Folder(manifest.sparkSession, folder).arrow_uri()
    n_cores = manifest.sparkSession.sparkContext.defaultParallelism
    file_metadata = materialise(
        _inspect_headers(manifest.repartition(n_cores), uri, settings)
    )
    n_files, n_bytes, max_file_bytes, n_workbooks = file_metadata.selectExpr(
        "count_if(status != 'hidden')",
        "zeroifnull(sum(bytes))",
        "zeroifnull(max(bytes))",
        "count_if(status = 'accepted' AND format = 'xlsx')",
    ).first()
    n_tasks = max(n_bytes // _BYTES_PER_TASK + n_files // _FILES_PER_TASK, n_cores)
    accepted_files = file_metadata.filter("status = 'accepted'")
    metadata_ddl = file_metadata.select(_FILE_METADATA_COLUMNS).schema.toDDL()

    csv_files = accepted_files.filter("format = 'csv'")
    is_small = col("bytes") <= piece_bytes
    pieces = csv_files.filter(is_small).selectExpr("*", "0L AS start", "bytes AS stop")
    if max_file_bytes > piece_bytes:
        pieces = pieces.union(
            split_files(csv_files.filter(~is_small), uri, piece_bytes, n_tasks)
        )
    csv_rows = (
        pieces.repartition(n_tasks)
        .mapInArrow(
            partial(_read_csv_pieces, uri),
            f"{metadata_ddl}, piece bigint, content binary",
        )
        .withColumn("records", _split_records("content"))
        .transform(_explode_records)
        .withColumn("fields", _fields(col("record")))
    )
    records = _select_source_columns(csv_rows, _unquote)
    if n_workbooks:
        workbooks = accepted_files.filter("format = 'xlsx'").repartition(n_workbooks)
        sheet_pieces = workbooks.mapInArrow(
            partial(_read_sheet_pieces, uri),
            f"{metadata_ddl}, piece bigint, records array<array<string>>",
        )
        sheet_rows = _explode_records(sheet_pieces).withColumnRenamed(
            "record", "fields"
        )
        records = records.union(_select_source_columns(sheet_rows, lambda cell: cell))
    return InvoiceFiles(
        file_metadata.select("file_name", "status", "missing_columns"), records, n_files
    )


def _inspect_headers(manifest: DataFrame, uri: str, settings: Settings) -> DataFrame:
    """Return each file's status and the ``positions`` of the source columns in its header."""
    file_format = when(lower("file_name").endswith(WORKBOOK_SUFFIX), "xlsx").otherwise(
        "csv"
    )
    skip_reason = (
        when(is_hidden(), "hidden")
        .when(col("bytes") == 0, "empty")
        .when(~lit(settings.source_format).isin(file_format, "both"), "other_format")
    )
    files_df = manifest.withColumns({"format": file_format, "unopened": skip_reason})
    headers_df = files_df.mapInArrow(
        partial(_read_headers, uri),
        f"{files_df.schema.toDDL()}, head binary, cells array<string>",
    )
    first_record = coalesce(get(_split_records("head"), 0), lit(""))
    csv_header = transform(_fields(first_record), _unquote)
    header = when(col("format") == "csv", csv_header).otherwise(col("cells"))
    position_exprs = (
        f"int(array_position(header, '{name}'))" for name in SOURCE_COLUMNS
    )
    missing_exprs = (
        f"if(array_contains(header, '{name}'), NULL, '{name}')"
        for name in SOURCE_COLUMNS
    )
    return headers_df.withColumn("header", header).selectExpr(
        *manifest.columns,
        "format",
        "length(head) AS header_bytes",
        f"array({', '.join(position_exprs)}) AS positions",
        "CASE WHEN unopened IS NOT NULL THEN unopened WHEN header IS NULL THEN 'unreadable' "
        "WHEN array_contains(positions, 0) THEN 'missing_columns' ELSE 'accepted' END AS status",
        f"if(status = 'missing_columns', concat_ws(',', {', '.join(missing_exprs)}), NULL) "
        "AS missing_columns",
    )


def _split_records(content_column: str) -> Column:
    return regexp_extract_all(
        decode(content_column, _ENCODING), lit(_RECORD_PATTERN), 0
    )


def _explode_records(pieces: DataFrame) -> DataFrame:
    """Explode each piece's ``records`` array into one row per record."""
    counted_df = pieces.select(
        *_FILE_METADATA_COLUMNS, "piece", size("records").alias("n_records"), "records"
    )
    exploded_df = counted_df.select(
        "*", posexplode_outer("records").alias("n_before", "record")
    )
    return exploded_df.drop("records").filter("record IS NOT NULL")


def _fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Most records have none and use a plain split."""
    regex_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), regex_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _select_source_columns(
    df: DataFrame, parse_field: Callable[[Column], Column]
) -> DataFrame:
    columns = (
        parse_field(expr(f"get(fields, positions[{index}] - 1)")).alias(name)
        for index, name in enumerate(SOURCE_COLUMNS)
    )
    return df.select(
        "file_name",
        *columns,
        from_micros(col("landed")).alias("loaded_at"),
        "piece",
        expr("n_before + 1L AS place"),
        expr("n_before + 1 = n_records AS ends_piece"),
    )


def _read_headers(
    uri: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)

    def read_file_header(entry: dict) -> tuple[bytes | None, list[str | None] | None]:
        if entry["unopened"]:
            return None, None
        with filesystem.open_input_file(f"{root}/{entry['file_name']}") as file:
            if entry["format"] == "csv":
                return read_header(file), None
            try:
                return None, next(read_sheet_rows(file, _DATE_COLUMN), [])
            except (BadZipFile, KeyError, ParseError):
                return None, None

    for listing in listings:
        csv_headers, sheet_headers = zip(*map(read_file_header, listing.to_pylist()))
        listing = listing.append_column("head", pa.array(csv_headers, pa.binary()))
        yield listing.append_column(
            "cells", pa.array(sheet_headers, pa.list_(pa.string()))
        )


def _read_csv_pieces(
    uri: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for listing in listings:
        for row_index, piece in enumerate(listing.to_pylist()):
            start = max(piece["start"], piece["header_bytes"])
            with filesystem.open_input_file(f"{root}/{piece['file_name']}") as file:
                content = file.read_at(max(piece["stop"] - start, 0), start)
            metadata = listing.select(
                [*_FILE_METADATA_COLUMNS, "start"]
            ).rename_columns([*_FILE_METADATA_COLUMNS, "piece"])
            yield metadata.take([row_index]).append_column(
                "content", pa.array([content])
            )


def _read_sheet_pieces(
    uri: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for listing in listings:
        for row_index, file_name in enumerate(listing["file_name"].to_pylist()):
            with filesystem.open_input_file(f"{root}/{file_name}") as file:
                records = islice(read_sheet_rows(file, _DATE_COLUMN), 1, None)
                metadata = listing.select(_FILE_METADATA_COLUMNS).take([row_index])
                for piece_index, piece_records in enumerate(
                    batched(records, _ROWS_PER_BATCH)
                ):
                    piece = metadata.append_column("piece", pa.array([piece_index]))
                    records_array = pa.array(
                        [piece_records], pa.list_(pa.list_(pa.string()))
                    )
                    yield piece.append_column("records", records_array)
