"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.queries.common import prepare_landing_folder
from repeatbuyer.session import new_scratch_path
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.schemas import INPUT_SCHEMAS
from repeatbuyer.sources.tables import input_path, read_input
from repeatbuyer.streaming.campaigns import CampaignTracker
from repeatbuyer.streaming.customers import (
    ChurnSpells,
    CohortRetention,
    CustomerMetrics,
)
from repeatbuyer.streaming.ingest import (
    FILES_PER_BATCH,
    LineDeduplicator,
    FileLoader,
    QualityMonitor,
)
from repeatbuyer.streaming.job import StreamJob, count_rows, read_table_stream
from repeatbuyer.streaming.revisions import LatestRevisions


def stream_load_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load landed files into the staging table, up to about half the backlog per micro-batch."""
    landing_dir = prepare_landing_folder(spark, data_dir)
    loader = FileLoader(spark, new_scratch_path(spark, "stream"), landing_dir, settings)
    n_files = read_input(spark, data_dir, "source_files").count()
    return loader.catch_up(loader.watch(min(n_files // 2 + 1, FILES_PER_BATCH)))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate incoming invoice lines by day, quality status and lateness."""
    job = QualityMonitor(spark, new_scratch_path(spark, "stream"), settings)
    return _catch_up(job, data_dir, "invoice_lines")


def stream_distinct_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate invoice lines and count the occurrences of each."""
    job = LineDeduplicator(spark, new_scratch_path(spark, "stream"), settings)
    return _catch_up(job, data_dir, "invoice_lines")


def stream_customer_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the customer table incrementally from the invoice line stream."""
    job = CustomerMetrics(spark, new_scratch_path(spark, "stream"), settings)
    return _catch_up(job, data_dir, "invoice_lines")


def stream_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the cohort retention table incrementally from the invoice line stream."""
    job = CohortRetention(spark, new_scratch_path(spark, "stream"), settings)
    return _catch_up(job, data_dir, "invoice_lines")


def stream_churn_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's activity periods and their outcomes."""
    job = ChurnSpells(spark, new_scratch_path(spark, "stream"), settings)
    return _catch_up(job, data_dir, "invoice_lines")


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest state of each revised invoice."""
    job = LatestRevisions(spark, new_scratch_path(spark, "stream"), settings)
    return _catch_up(job, data_dir, "invoice_revisions")


def stream_campaign_tracking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily buyers and revenue by campaign and test arm."""
    campaigns = read_input(spark, data_dir, "campaigns")
    assignments = read_input(spark, data_dir, "campaign_assignments")
    job = CampaignTracker(
        spark, new_scratch_path(spark, "stream"), campaigns, assignments, settings
    )
    return _catch_up(job, data_dir, "invoice_lines")


def _catch_up(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    read_args = job.spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    return job.catch_up(read_table_stream(*read_args), count_rows(*read_args))
