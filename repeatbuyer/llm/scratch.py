"""Intermediate tables persisted to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.session import new_scratch_path
from repeatbuyer.sources.folders import escape_glob

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table in shared storage, and return that table."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materialises DataFrames in a new directory, deleted on exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    table_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up shuffle files no longer needed."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
