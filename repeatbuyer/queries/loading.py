"""Ingestion and data quality queries for invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics import quality, staging
from repeatbuyer.plans import load
from repeatbuyer.queries.common import (
    prepare_landing_folder,
    create_scratch_warehouse,
    read_lines,
)
from repeatbuyer.session import new_scratch_path
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.tables import read_input


def load_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land and load the source CSV files, and return the staging table."""
    landing_dir = prepare_landing_folder(spark, data_dir)
    return load.load_transactions(
        landing_dir, create_scratch_warehouse(spark), settings
    ).staging.drop("loaded_at")


def quarantine_unreadable_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the source files, and trace each unparseable date or number to its file and record."""
    warehouse = create_scratch_warehouse(spark)
    load.load_transactions(
        prepare_landing_folder(spark, data_dir), warehouse, settings, quarantine=True
    )
    return warehouse.read(load.QUARANTINE_TABLE).drop("file_name")


def source_file_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit each source file's header and record counts, and identify duplicate deliveries."""
    source_files = read_input(spark, data_dir, "source_files")
    return load.audit_deliveries(
        source_files, new_scratch_path(spark, "landing"), settings
    )


def normalise_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast the raw string columns to the staging schema, setting unparseable values to null."""
    return staging.normalise(read_input(spark, data_dir, "raw_lines"), settings)


def coercion_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the values that are missing, unparseable or altered by coercion in each raw column."""
    return staging.coercion_audit(read_input(spark, data_dir, "raw_lines"), settings)


def clean_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid purchases by known customers, with revenue per line."""
    return staging.clean_transactions(read_lines(spark, data_dir))


def invoice_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate clean lines to order level."""
    return staging.invoice_totals(read_lines(spark, data_dir))


def quality_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise staged lines by data quality status."""
    return quality.quality_summary(read_lines(spark, data_dir))


def date_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date range of invoice lines from known customers."""
    return quality.date_range(read_lines(spark, data_dir))


def top_countries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five countries by number of invoice lines from known customers."""
    return quality.top_countries(read_lines(spark, data_dir))


def dataset_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the lines remaining after each cleaning rule."""
    return quality.dataset_funnel(read_lines(spark, data_dir))


def country_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each country's share of clean lines and revenue."""
    return quality.country_share(read_lines(spark, data_dir))
