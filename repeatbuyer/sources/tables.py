"""Parquet tables with schema-validated reads and full overwrites."""

import logging
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, substring_index
from pyspark.sql.types import StructType

from repeatbuyer.sources.folders import Folder, escape_glob
from repeatbuyer.sources.schemas import INPUT_SCHEMAS

log = logging.getLogger(__name__)

_BUILD_PREFIX = "_build-"


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def table_exists(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).published() is not None


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a table, selecting exactly the columns of ``schema`` if one is given.

    A missing column raises an error. Spark would otherwise fill it with nulls, and cleaning would
    then silently drop every line.
    """
    folder = Folder(spark, path).published()
    if folder is None:
        raise FileNotFoundError(f"There is no table at {path}")
    escaped_path = escape_glob(folder.path)
    stored_df = spark.read.parquet(escaped_path)
    if schema is None:
        return stored_df
    expected_schema = StructType.fromDDL(schema)
    actual_columns = {name.lower() for name in stored_df.columns}
    missing = [name for name in expected_schema.names if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"The table at {path} lacks the columns {', '.join(missing)}"
        )
    return (
        spark.read.schema(expected_schema)
        .parquet(escaped_path)
        .select(*expected_schema.names)
    )


def replace_table(df: DataFrame, path: str, build_id: str | None = None) -> DataFrame:
    """Atomically overwrite a table with ``df`` and return the stored table.

    ``df`` may be derived from the table it replaces. ``build_id`` is recorded in the name of an
    empty marker file, which readers ignore.
    """
    spark = df.sparkSession

    def write(temp_path: str) -> None:
        df.write.parquet(temp_path)
        if build_id:
            Folder(spark, temp_path).child(_BUILD_PREFIX + build_id).write_text()

    Folder(spark, path).publish(write)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def find_affected_files(
    table: DataFrame, filter_affected: Callable[[DataFrame], DataFrame], depth: int = 1
) -> tuple[list[str], DataFrame]:
    """Return the names of the files that contain an affected row, and all rows in those files.

    ``filter_affected`` selects the rows; its input includes the file size as ``file_bytes``. Each
    name is the last ``depth`` components of the file's path, as ``Folder.exchange`` expects.
    """
    relative_path = substring_index("_metadata.file_path", "/", -depth)
    df = table.withColumns(
        {"file": relative_path, "file_bytes": col("_metadata.file_size")}
    )
    file_names = [
        row.file for row in filter_affected(df).select("file").distinct().collect()
    ]
    return list(map(unquote, file_names)), table.filter(relative_path.isin(file_names))


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return read_table(spark, input_path(data_dir, name), INPUT_SCHEMAS[name])


class Warehouse:
    """A folder of named tables that tracks the number of rows written to each."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.row_counts: dict[str, int] = {}
        self._is_registered = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    def replace(
        self, name: str, df: DataFrame, build_id: str | None = None
    ) -> DataFrame:
        """Overwrite a table, log its row count and return the stored table."""
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("n"))
        stored_df = replace_table(observed_df, self.path(name), build_id)
        self.row_counts[name] = observation.get["n"]
        log.info("%s holds %d rows", name, self.row_counts[name])
        if self._is_registered:
            stored_df.createOrReplaceTempView(name)
        return stored_df

    def build_of(self, name: str) -> str | None:
        """Return the ID of the build that wrote a table, or ``None`` if it has no build marker."""
        entries = Folder(self.spark, self.path(name)).published().names()
        markers = (entry for entry in entries if entry.startswith(_BUILD_PREFIX))
        return next((marker.removeprefix(_BUILD_PREFIX) for marker in markers), None)

    def register(self) -> list[str]:
        """Register the stored tables as temporary views and return their names.

        ``spark.sql`` and ``spark.table`` can then query them by name, and every ``replace`` on this
        instance refreshes the view. Folders that are not tables are skipped.
        """
        self._is_registered = True
        root = Folder(self.spark, self.root)
        table_names = [
            name
            for name in root.names()
            if re.fullmatch(r"[A-Za-z]\w*", name)
            and root.child(name).holds("*.parquet")
        ]
        for name in table_names:
            self.read(name).createOrReplaceTempView(name)
        return table_names
