"""Queries that rebuild, correct and export stored tables."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics import cancellations, revisions
from repeatbuyer.analytics.campaigns import campaign_uplift
from repeatbuyer.analytics.cohorts import cohort_retention
from repeatbuyer.analytics.rfm import rfm_segments
from repeatbuyer.models import churn
from repeatbuyer.models.registry import get_latest_model
from repeatbuyer.plans import (
    catalog,
    checks,
    corrections,
    customer_upsert,
    export,
    marts,
    monthly_refresh,
    refresh,
)
from repeatbuyer.plans.load import STAGING_TABLE
from repeatbuyer.plans.training import PREDICTIONS_TABLE
from repeatbuyer.queries.common import (
    prepare_landing_folder,
    create_scratch_warehouse,
    read_lines,
)
from repeatbuyer.session import new_scratch_path
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.schemas import STAGING_COLUMNS
from repeatbuyer.sources.tables import input_path, read_input


def build_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the six analytics tables and return their row counts."""
    return marts.build_marts(
        input_path(data_dir, "invoice_lines"), create_scratch_warehouse(spark), settings
    )


def reconcile_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the six analytics tables and run cross-table reconciliation checks."""
    warehouse = create_scratch_warehouse(spark)
    marts.build_marts(input_path(data_dir, "invoice_lines"), warehouse, settings)
    return checks.reconcile_marts(warehouse)


def export_dashboard_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the four dashboard tables as CSV extracts and return the export manifest."""
    lines = read_lines(spark, data_dir)
    segments = rfm_segments(lines, settings)
    model = get_latest_model(read_input(spark, data_dir, "saved_models"))
    tables = {
        marts.SEGMENTS_TABLE: segments,
        marts.RETENTION_TABLE: cohort_retention(lines),
        PREDICTIONS_TABLE: churn.predictions(churn.churn_features(segments), model),
        marts.UPLIFT_TABLE: campaign_uplift(lines, settings),
    }
    return export.export_tables(spark, tables, new_scratch_path(spark, "exports"))


def full_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline from source files to extracts and return one row per customer."""
    landing_dir = prepare_landing_folder(spark, data_dir)
    export_dir = new_scratch_path(spark, "exports")
    return refresh.full_refresh(
        landing_dir, create_scratch_warehouse(spark), export_dir, settings
    )


def incremental_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each month's lines and corrections into a warehouse, and log every customer change."""
    lines = read_lines(spark, data_dir)
    revisions_df = read_input(spark, data_dir, "invoice_revisions")
    return monthly_refresh.incremental_refresh(
        lines, revisions_df, create_scratch_warehouse(spark), settings
    )


def publish_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish every warehouse table to the catalog and return the data dictionary."""
    lines_path, models_path = (
        input_path(data_dir, name) for name in ("invoice_lines", "saved_models")
    )
    export_dir = new_scratch_path(spark, "exports")
    return catalog.publish_catalog(
        lines_path, models_path, create_scratch_warehouse(spark), export_dir, settings
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each month's loads in order and return the customer table."""
    base_path = new_scratch_path(spark, "customer-upsert")
    return customer_upsert.upsert_customers(
        read_lines(spark, data_dir), base_path, settings
    )


def merge_invoice_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge back-office corrections into a stored copy of the staging table and return it."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(
        STAGING_TABLE, read_lines(spark, data_dir).select(*STAGING_COLUMNS)
    )
    return corrections.merge_revisions(
        read_input(spark, data_dir, "invoice_revisions"), warehouse
    )


def revised_customer_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers whose metrics, churn label or segment change after corrections."""
    revisions_df = read_input(spark, data_dir, "invoice_revisions")
    return revisions.revised_customer_changes(
        read_lines(spark, data_dir), revisions_df, settings
    )


def restate_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the retention table, restate it with late-arriving lines and report the changes."""
    lines = read_lines(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    corrections.publish_retention(lines, warehouse, settings)
    return corrections.restate_retention(lines, warehouse)


def net_cancellations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each purchase with its quantity and revenue net of cancellations."""
    return cancellations.net_purchases(read_lines(spark, data_dir))


def net_customer_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's orders, spend, recency and churn label net of cancellations."""
    return cancellations.net_customer_metrics(
        net_cancellations(spark, data_dir), settings
    )
