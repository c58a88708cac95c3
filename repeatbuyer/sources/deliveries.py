"""Write and list source invoice files in the landing directory."""

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, regexp_extract

from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.sources.folders import Folder

# Relative file path, size in bytes, and modification time in microseconds since the Unix epoch.
MANIFEST_SCHEMA = "file_name string, bytes bigint, landed bigint"

FILES_PER_FOLDER = 10_000


def land_files(source_files: DataFrame, landing_dir: str) -> None:
    """Write each row's ``file_bytes`` unchanged to ``<file_id>.csv`` from the executors.

    Files are named by ID because source file names are not unique, and are sharded into numbered
    subdirectories to bound listing sizes. Writes are atomic and existing files are skipped, so
    task retries and reruns are idempotent.
    """
    landing_folder = Folder(source_files.sparkSession, landing_dir)
    landing_folder.create()
    uri = landing_folder.arrow_uri()

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for file_id, file_bytes in rows:
            subdir = f"{root}/{file_id // FILES_PER_FOLDER}"
            target_path = f"{subdir}/{file_id:d}.csv"
            temp_path = f"{subdir}/.{uuid.uuid4().hex}"
            if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
                filesystem.create_dir(subdir)
                with filesystem.open_output_stream(temp_path) as output:
                    output.write(file_bytes)
                filesystem.move(temp_path, target_path)

    source_files.select("file_id", "file_bytes").foreachPartition(write_partition)


def landed_file_id() -> Column:
    """Extract the ID from a ``file_name`` generated by ``land_files``; null for any other name."""
    return regexp_extract("file_name", r"(?<![^/])(-?\d+)\.csv\z", 1).try_cast("bigint")


def is_hidden() -> Column:
    """Check whether any path component of ``file_name`` starts with ``.`` or ``_``.

    Writers use these prefixes for marker and temporary files.
    """
    return col("file_name").rlike("(?<![^/])[._]")


def list_files(spark: SparkSession, directory: str, subpath: str = "") -> DataFrame:
    """Return a recursive file manifest of ``directory``, optionally restricted to ``subpath``.

    The manifest is empty if the path does not exist. Tasks list subdirectories in parallel, each
    handling one at a time. Spark's built-in listing would collect all names in one process and
    skip the empty and hidden files that must be reported.
    """
    uri = Folder(spark, directory).arrow_uri()

    def expand_dirs(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)

        def to_manifest_row(name: str, entry: fs.FileInfo) -> dict:
            mtime_us = entry.mtime_ns and entry.mtime_ns // 1000
            return {"file_name": name, "bytes": entry.size, "landed": mtime_us}

        def list_entries(name: str) -> Iterator[dict]:
            path = posixpath.join(root, name)
            if (file_info := filesystem.get_file_info(path)).is_file:
                yield to_manifest_row(name, file_info)
                return
            for entry in filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                child_path = posixpath.join(name, entry.base_name)
                if recursive and not entry.is_file:
                    yield from list_entries(child_path)
                else:
                    yield to_manifest_row(child_path, entry)

        for batch in batches:
            yield batch.filter(batch["bytes"].is_valid())
            for name in batch["file_name"].filter(batch["bytes"].is_null()).to_pylist():
                for entries in batched(list_entries(name), FILES_PER_FOLDER):
                    yield pa.RecordBatch.from_pylist(entries, batch.schema)

    return (
        create_local_df(spark, [(subpath, None, None)], MANIFEST_SCHEMA)
        .mapInArrow(partial(expand_dirs, False), MANIFEST_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism)
        .mapInArrow(partial(expand_dirs, True), MANIFEST_SCHEMA)
    )
