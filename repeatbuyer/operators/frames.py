"""Helpers for small DataFrames: settings, model parameters and final reports."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in a single task, so use it only on DataFrames that
    do not grow with the data, such as one row per label, decile or calendar day.
    """
    return Window.partitionBy()
