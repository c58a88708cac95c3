"""Streaming ingestion jobs: file loading, data quality monitoring and line deduplication."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    expr,
    lit,
    min_by,
    nvl,
    when,
)

from repeatbuyer.analytics.staging import normalise
from repeatbuyer.functions.dates import as_date, in_date_range
from repeatbuyer.functions.lines import quality_status
from repeatbuyer.plans.load import report_rejections
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.batch_tables import AppendTable, KeyedTable, MergedTable
from repeatbuyer.sources.deliveries import is_hidden, landed_file_id, list_files
from repeatbuyer.sources.folders import Folder, escape_glob
from repeatbuyer.sources.invoice_files import FILE_REPORT_SCHEMA, read_invoice_files
from repeatbuyer.sources.schemas import STAGING_SCHEMA, STAGING_COLUMNS
from repeatbuyer.streaming.job import StreamJob

FILES_PER_BATCH = 10_000
LATE_AFTER_HOURS = 24

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileLoader(StreamJob):
    """Appends each invoice file in a landing folder to a staging table exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing_dir: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.landing = landing_dir.rstrip("/")
        self.files = AppendTable(spark, f"{self.folder}/files", FILE_REPORT_SCHEMA)
        self.last_table = AppendTable(
            spark,
            f"{self.folder}/stg_transactions",
            f"file_id bigint, {STAGING_SCHEMA}",
        )

    def watch(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return this job's input: a streaming manifest of the files in the landing folder."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
        name_start = len(Folder(self.spark, self.landing).qualified()) + 2
        return reader.load(escape_glob(self.landing), **options).selectExpr(
            f"substring(path, {name_start}) AS file_name",
            "length AS bytes",
            "unix_micros(modificationTime) AS landed",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        files = read_invoice_files(batch_df, self.landing, self.settings)
        self.files.commit(batch_id, files.report)
        normalised_df = normalise(files.records, self.settings)
        self.last_table.commit(
            batch_id, normalised_df.withColumn("file_id", landed_file_id())
        )

    def rejected_files(self) -> DataFrame:
        """Return the rejected files with reasons. Hidden and empty files never reach a batch."""
        status = (
            when(is_hidden(), "hidden").when(col("bytes") == 0, "empty").alias("status")
        )
        landing_files = list_files(self.spark, self.landing).select("file_name", status)
        reports = self.files.read().unionByName(landing_files, allowMissingColumns=True)
        return reports.filter("status != 'accepted'")

    def catch_up(self, stream: DataFrame, n_rows: int = 0) -> DataFrame:
        staging_df = super().catch_up(stream, n_rows)
        report_rejections(self.rejected_files())
        return staging_df


class QualityMonitor(StreamJob):
    """Counts total, late and undated lines by load date and quality status."""

    state_partitions = 4

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.last_table = KeyedTable(
            spark,
            f"{self.folder}/daily_quality",
            "load_date date, status string, n bigint, late_lines bigint, undated_lines bigint",
            keys=["load_date", "status"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = expr(f"loaded_at > invoice_date + INTERVAL {LATE_AFTER_HOURS} HOURS")
        return stream.groupBy(
            as_date("loaded_at").alias("load_date"), quality_status().alias("status")
        ).agg(
            count("*").alias("n"),
            count_if(is_late).alias("late_lines"),
            count_if(col("invoice_date").isNull()).alias("undated_lines"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.last_table.commit(batch_id, batch_df)


class LineDeduplicator(StreamJob):
    """Deduplicates lines, tracking each one's first load time and total and re-sent copy counts.

    The table grows with the full history. It is partitioned by invoice month, and duplicates share
    an invoice date, so a batch scans only its own dates and rewrites only files with a match.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.last_table = MergedTable(
            spark,
            f"{self.folder}/distinct_lines",
            f"{STAGING_SCHEMA}, first_loaded_at timestamp_ntz, copies bigint, resent_copies bigint",
            keys=[
                "invoice_date",
                *(name for name in STAGING_COLUMNS if name != "invoice_date"),
            ],
            partition=nvl(
                date_format(as_date("invoice_date"), "yyyy-MM"), lit("undated")
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        line_counts = batch_df.selectExpr(
            *STAGING_COLUMNS,
            "loaded_at AS first_loaded_at",
            "1L AS copies",
            "0L AS resent_copies",
        )
        self.last_table.merge(
            batch_id, line_counts, _build_date_filter, _merge_duplicate_counts
        )


def _build_date_filter(lines: DataFrame) -> Column:
    """Build a filter for null dates and the dates in ``lines``, with consecutive days as ranges."""
    date_rows = lines.select(as_date("invoice_date")).dropna().distinct().collect()
    days = {row[0].toordinal() for row in date_rows}
    start_dates = map(
        date.fromordinal, sorted(day for day in days if day - 1 not in days)
    )
    end_dates = map(
        date.fromordinal, sorted(day for day in days if day + 1 not in days)
    )
    predicates = (
        in_date_range("invoice_date", *bounds) for bounds in zip(start_dates, end_dates)
    )
    return reduce(operator.or_, predicates, col("invoice_date").isNull())


def _merge_duplicate_counts(tallies: DataFrame) -> DataFrame:
    """Merge counts into one row per line. Copies loaded after the first load count as re-sent."""
    counts_per_load = tallies.groupBy(*STAGING_COLUMNS, "first_loaded_at").agg(
        F.sum("copies").alias("copies"), expr("sum(copies - resent_copies) AS original")
    )
    return counts_per_load.groupBy(*STAGING_COLUMNS).agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.sum("copies").alias("copies"),
        (F.sum("copies") - min_by("original", "first_loaded_at")).alias(
            "resent_copies"
        ),
    )
