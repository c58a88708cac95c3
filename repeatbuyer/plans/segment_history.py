"""Maintain customer segment history as a slowly changing dimension (SCD Type 2)."""

import logging
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from repeatbuyer.analytics.snapshots import segment_history, segment_snapshots
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.batch_tables import KeyedTable

log = logging.getLogger(__name__)

HISTORY_SCHEMA = "customer_id string, valid_from date, valid_to date, segment string, is_current boolean"

# Commit long backfills in several batches so that an interruption does not lose all progress.
MONTHS_PER_BATCH = 6


def update_segment_history(
    lines: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge missing month-end snapshots up to ``as_of`` into the history at ``path`` and return it.

    When a customer's segment changes, their current row is closed and a new one inserted; only
    those rows are written. All missing month ends are scored in one pass over the lines. A batch's
    ID is its last month end (e.g. ``20111130``), so no batch can be merged twice.
    """
    history = KeyedTable(
        lines.sparkSession, path, HISTORY_SCHEMA, ["customer_id", "valid_from"]
    )
    last_batch_id = max(history.batches(), default=0)
    pending_days = [
        day for day in settings.month_ends if _date_to_batch_id(day) > last_batch_id
    ]
    if pending_days:
        snapshots = segment_snapshots(lines, pending_days, settings)
        for month_ends in batched(pending_days, MONTHS_PER_BATCH):
            _merge_history(history, snapshots, month_ends[0], month_ends[-1])
            log.info("Merged %d month end(s) up to %s", len(month_ends), month_ends[-1])
    return history.read()


def _merge_history(
    history: KeyedTable, snapshots: DataFrame, first_day: date, last_day: date
) -> None:
    columns = ["customer_id", "as_of_date", "segment"]
    current = (
        history.read()
        .filter("is_current")
        .withColumnRenamed("valid_from", "as_of_date")
    )
    incoming = snapshots.filter(col("as_of_date").between(first_day, last_day))
    versions = segment_history(
        current.select(*columns).unionByName(incoming.select(*columns))
    )
    is_closed_or_new = ~col("is_current") | (col("valid_from") >= first_day)
    history.commit(_date_to_batch_id(last_day), versions.filter(is_closed_or_new))


def _date_to_batch_id(day: date) -> int:
    return int(f"{day:%Y%m%d}")
