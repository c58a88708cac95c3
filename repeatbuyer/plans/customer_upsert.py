"""Incrementally upsert new loads into the stored customer table, avoiding a full rebuild."""

from collections.abc import Collection, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    lit,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from repeatbuyer.analytics.customers import (
    CUSTOMER_COLUMNS,
    rollup_aggregates,
    with_derived_metrics,
)
from repeatbuyer.analytics.increments import SIGHTING_KEYS, increments, sightings
from repeatbuyer.functions.dates import as_date, day_start, in_date_range
from repeatbuyer.functions.lines import is_clean
from repeatbuyer.functions.money import TICKS_TYPE
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.operators.repeat import repeat_rows
from repeatbuyer.session import (
    configured,
    materialise,
    limit_task_size,
    compute_task_limits,
)
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.batch_tables import AppendTable, KeyedTable, Ledger

_TOTALS_SCHEMA = (
    "first_purchase_date timestamp_ntz, last_purchase_date timestamp_ntz, "
    f"line_count bigint, spend_ticks {TICKS_TYPE}"
)
_CUSTOMERS_SCHEMA = (
    f"customer_id string, {_TOTALS_SCHEMA}, frequency bigint, unique_products bigint, "
    "countries_count bigint, first_month bigint, last_month bigint"
)
_OBSERVED_VALUES_SCHEMA = (
    f"customer_id string, metric string, value string, period bigint, {_TOTALS_SCHEMA}"
)
_PURCHASES_SCHEMA = (
    "invoice_no string, stock_code string, quantity bigint, invoice_date timestamp_ntz, "
    "unit_price double, customer_id string, country string, loaded_at timestamp_ntz"
)
_DAILY_CHECKSUMS_SCHEMA = "day date, purchases bigint, hash_sum decimal(38,0)"

# A batch ID combines the run number and load month, e.g. 3201105 is run 3, May 2011.
_RUN_ID_STRIDE = 1_000_000


class ChangedLoadError(RuntimeError):
    """Raised when previously merged purchases are missing from their source load."""


class CustomerTable(KeyedTable):
    """Running totals per customer, stored in ``<folder>/customers``.

    Recency, age and the churn label are derived on read. They change daily even for inactive
    customers, so storing them would mean rewriting every row.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        super().__init__(
            spark, f"{base_path}/customers", _CUSTOMERS_SCHEMA, keys=["customer_id"]
        )

    def merge(self, increments_df: DataFrame, batch_ids: Sequence[int]) -> None:
        """Upsert the new and changed customers of each batch in ``batch_ids``, in order.

        ``increments_df`` holds the ``increments`` of the values first observed in these batches.
        The batch IDs must match its periods and come after those already applied.
        """
        month = col("period") % _RUN_ID_STRIDE
        updates = increments_df.withColumns({"first_month": month, "last_month": month})
        if self.batches():
            updates = materialise(updates)
            updates = updates.unionByName(self.read(updates), allowMissingColumns=True)

        running_window = Window.partitionBy("customer_id").orderBy(
            asc_nulls_first("period")
        )
        month_aggs = {
            "first_month": F.min("first_month"),
            "last_month": F.max("last_month"),
        }
        totals = {
            name: agg.over(running_window)
            for name, agg in (rollup_aggregates() | month_aggs).items()
        }
        self.commit_each(
            batch_ids,
            updates.withColumns(totals).filter("period IS NOT NULL"),
            "period",
        )

    def metrics(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return customer metrics with the first and last load month that affected each row."""
        month_columns = (
            day_start(expr(f"make_date({month} div 100, {month} % 100, 1)")).alias(name)
            for name, month in (
                ("first_batch", "first_month"),
                ("last_batch", "last_month"),
            )
        )
        metrics_df = with_derived_metrics(self.read(), settings.as_of, settings)
        return metrics_df.select(*CUSTOMER_COLUMNS, *month_columns)


def upsert_customers(
    lines: DataFrame, base_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge unprocessed purchases from ``lines`` into the customer table under ``base_path``.

    Loads are batched by calendar month of ``loaded_at`` and merged oldest first. A log of merged
    purchases and a checksum per load date are stored alongside the table. Only days whose checksum
    differs are processed, so a late-arriving load, or the remainder of a partially merged one,
    becomes a later batch.

    Days absent from ``lines`` are left unchanged, so it is enough to pass recent complete days.
    Raises ``ChangedLoadError``, changing nothing, if a merged purchase is missing from its day.
    """
    spark = lines.sparkSession
    customers = CustomerTable(spark, base_path)
    purchase_log = AppendTable(spark, f"{base_path}/purchases", _PURCHASES_SCHEMA)
    checksum_table = AppendTable(spark, f"{base_path}/days", _DAILY_CHECKSUMS_SCHEMA)
    # An interrupted run may have left unmerged batches in the other tables.
    applied_batch_ids = customers.batches()

    checksum_totals = (
        checksum_table.read_batches(applied_batch_ids)
        .groupBy("day")
        .sum("purchases", "hash_sum")
    )
    stored_checksums = {row.day: row[1:] for row in checksum_totals.collect()}
    source_checksums = {
        row.day: row[1:]
        for row in _compute_daily_checksums(
            lines.select(purchase_log.columns)
        ).collect()
    }
    pending_days = {
        day
        for day in source_checksums
        if stored_checksums.get(day) != source_checksums[day]
    }
    if None in pending_days:
        raise ValueError("Lines without loaded_at belong to no batch")
    if pending_days:
        purchases = lines.filter(is_clean()).select(purchase_log.columns)
        new_purchases = purchases.filter(
            _loaded_on_days(pending_days - stored_checksums.keys())
        )
        if changed_days := pending_days & stored_checksums.keys():
            stored_purchases = purchase_log.read_batches(applied_batch_ids).filter(
                _loaded_on_days(changed_days)
            )
            new_purchases = new_purchases.union(
                _subtract_known_purchases(
                    purchases.filter(_loaded_on_days(changed_days)), stored_purchases
                )
            )

        run_offset = (
            max(purchase_log.batches(), default=0) // _RUN_ID_STRIDE + 1
        ) * _RUN_ID_STRIDE
        batch_ids = sorted(
            {run_offset + 100 * day.year + day.month for day in pending_days}
        )
        batched_purchases = new_purchases.withColumn(
            "number", _batch_id_column(run_offset, "loaded_at")
        )
        deltas = [
            (
                day,
                *_checksum_delta(
                    source_checksums[day], stored_checksums.get(day, (0, 0))
                ),
            )
            for day in pending_days
        ]
        deltas_df = create_local_df(spark, deltas, _DAILY_CHECKSUMS_SCHEMA).withColumn(
            "number", _batch_id_column(run_offset, "day")
        )
        # A row group cannot be split across tasks, so write the purchase log in small chunks too.
        with configured(
            spark, compute_task_limits(spark, sum(n_new for _, n_new, _ in deltas))
        ):
            purchase_log.commit_each(batch_ids, batched_purchases, "number")
            checksum_table.commit_each(batch_ids, deltas_df.coalesce(1), "number")
            observed_values = sightings(
                purchase_log.read_batches(batch_ids),
                _batch_id_column(run_offset, "loaded_at"),
            )
            customers.merge(
                increments(
                    _record_new_values(observed_values, base_path, applied_batch_ids)
                ),
                batch_ids,
            )
    return customers.metrics(settings)


def _batch_id_column(run_offset: int, date_column: str) -> Column:
    return run_offset + (
        100 * year(as_date(date_column)) + F.month(as_date(date_column))
    ).cast("bigint")


def _loaded_on_days(days: Collection[date]) -> Column:
    if not days:
        return lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return in_date_range("loaded_at", min(days), max(days)) & expr(
        f"date(loaded_at) IN ({date_literals})"
    )


def _compute_daily_checksums(lines: DataFrame) -> DataFrame:
    """Compute the purchase count and an order-independent hash for each load date."""
    row_hash = when(is_clean(), xxhash64(*lines.columns)).cast("decimal(28,0)")
    return lines.groupBy(as_date("loaded_at").alias("day")).agg(
        count(row_hash).alias("purchases"),
        zeroifnull(F.sum(row_hash)).alias("hash_sum"),
    )


def _checksum_delta(
    source_checksum: tuple, stored_checksum: tuple
) -> tuple[int, Decimal]:
    """Return the checksum of a day's new purchases. Checksums are sums, so no scan is needed."""
    # Subtract as integers because Python rounds Decimal arithmetic to 28 digits.
    purchase_count, hash_sum = (
        int(new) - int(old) for new, old in zip(source_checksum, stored_checksum)
    )
    return purchase_count, Decimal(hash_sum)


def _subtract_known_purchases(source_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the source purchases minus the stored ones, as a multiset difference."""
    signed_rows = source_df.withColumn("copies", lit(1)).union(
        stored_df.withColumn("copies", lit(-1))
    )
    count_deltas = signed_rows.groupBy(source_df.columns).agg(
        F.sum("copies").alias("copies")
    )
    with limit_task_size(signed_rows):
        count_deltas = materialise(count_deltas.filter("copies != 0"))
    if missing_row := count_deltas.filter("copies < 0").first():
        raise ChangedLoadError(
            f"A merged line of invoice {missing_row.invoice_no} is no longer in the load of "
            f"{missing_row.loaded_at}. It cannot be taken back; build the table anew in another folder"
        )
    return repeat_rows(count_deltas, "copies")


def _record_new_values(
    observed_values: DataFrame, base_path: str, applied_batch_ids: Sequence[int]
) -> DataFrame:
    """Commit values not observed in any applied batch to the ledger, and return the new rows.

    This deduplicates invoices, products and countries across batches. The ledger stores one row per
    value rather than a set per customer, so large customers are spread across tasks to avoid skew.
    """
    ledger = Ledger(
        observed_values.sparkSession,
        f"{base_path}/sightings",
        _OBSERVED_VALUES_SCHEMA,
        SIGHTING_KEYS,
    )
    if applied_batch_ids:
        observed_values = materialise(observed_values)
        stored_values = ledger.read(observed_values).filter(
            f"period IN ({', '.join(map(str, applied_batch_ids))})"
        )
        observed_values = observed_values.join(
            stored_values, list(SIGHTING_KEYS), "anti"
        )
    ledger_batch_id = len(ledger.batches())
    ledger.commit(ledger_batch_id, observed_values)
    return ledger.read_batches([ledger_batch_id])
