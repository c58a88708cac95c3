"""Publishing job: write every warehouse layer and register its tables for querying by name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from repeatbuyer.plans.export import export_tables
from repeatbuyer.plans.load import STAGING_TABLE
from repeatbuyer.plans.marts import MARTS, RETENTION_TABLE, SEGMENTS_TABLE, build_marts
from repeatbuyer.plans.training import PREDICTIONS_TABLE, score_customers
from repeatbuyer.session import configured, limit_rows_per_file, compute_task_limits
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.schemas import STAGING_SCHEMA
from repeatbuyer.sources.tables import Warehouse, read_table

PUBLISHED_TABLES = (STAGING_TABLE, *MARTS, PREDICTIONS_TABLE)


def publish_catalog(
    lines_path: str,
    models_path: str,
    warehouse: Warehouse,
    export_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite and register the staging, mart and prediction tables; return their data dictionary.

    The tables are built from the table at ``lines_path`` and the latest model at ``models_path``.
    The retention table is also exported to ``export_path`` as CSV. Later sessions can call
    ``Warehouse.register`` to register the same table names without a rebuild.
    """
    spark = warehouse.spark
    with limit_rows_per_file(spark):
        warehouse.replace(STAGING_TABLE, read_table(spark, lines_path, STAGING_SCHEMA))
    # Limit task size: distinct counts hold about one group per row, before and after the shuffle.
    with configured(
        spark, compute_task_limits(spark, warehouse.row_counts[STAGING_TABLE])
    ):
        build_marts(warehouse.path(STAGING_TABLE), warehouse, settings)
    score_customers(warehouse.read(SEGMENTS_TABLE), models_path, warehouse)
    export_tables(
        spark, {RETENTION_TABLE: warehouse.read(RETENTION_TABLE)}, export_path
    )
    warehouse.register()
    return build_data_dictionary(spark, PUBLISHED_TABLES)


def build_data_dictionary(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return each column's position, type, row count and null count, scanning each table once."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.table(table_name)
        column_stats = (
            struct(
                lit(table_name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(position).cast("bigint").alias("column_position"),
                lit(dtype).alias("data_type"),
                count("*").alias("row_count"),
                count_if(df[column].isNull()).alias("null_count"),
            )
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        )
        return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))

    return reduce(DataFrame.union, map(profile_table, table_names))
