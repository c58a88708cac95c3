"""Shared input and setup helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics.rfm import segmented_customers
from repeatbuyer.session import new_scratch_path
from repeatbuyer.settings import Settings
from repeatbuyer.sources.deliveries import land_files
from repeatbuyer.sources.tables import Warehouse, read_input, replace_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "invoice_lines")


def build_segments(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Build customer segments without product counts."""
    return segmented_customers(read_lines(spark, data_dir), settings)


def build_full_segments(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build customer segments with all columns required by the churn model."""
    return segmented_customers(
        read_lines(spark, data_dir), settings, count_products=True
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory for a query that runs a job."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def write_scratch_table(name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a new scratch warehouse and return that table."""
    return replace_table(df, create_scratch_warehouse(df.sparkSession).path(name))


def prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the source files to a new landing folder and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    land_files(read_input(spark, data_dir, "source_files"), landing_dir)
    return landing_dir
