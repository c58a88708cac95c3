"""Streaming jobs for customer metrics, cohort retention and activity spells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from repeatbuyer.analytics import activity, cohorts
from repeatbuyer.analytics.customers import CUSTOMER_COLUMNS
from repeatbuyer.analytics.increments import increments, sightings
from repeatbuyer.functions.dates import month_start
from repeatbuyer.functions.lines import is_clean_and_dated
from repeatbuyer.plans.customer_upsert import CustomerTable
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.batch_tables import KeyedTable, SnapshotTable
from repeatbuyer.streaming.job import StreamJob, batch_timestamp

# Salting spreads the lines of one customer and month across at most this many tasks.
_SALT_BUCKETS = 256


class CustomerMetrics(StreamJob):
    """Maintains the customer table, upserting only the customers affected by each batch.

    Spark's state store holds one row for each invoice, product and country already counted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.customers = self.last_table = CustomerTable(spark, self.folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sightings(stream, batch_timestamp()).filter("period = last_period")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch is one period. Grouping by customer alone partitions the rows for the merge.
        deltas = increments(batch_df, keys=["customer_id"])
        self.customers.merge(
            deltas.withColumn("period", lit(batch_id).cast("bigint")), [batch_id]
        )

    def read(self) -> DataFrame:
        return self.customers.metrics(self.settings).select(*CUSTOMER_COLUMNS)


class CohortRetention(StreamJob):
    """Maintains the retention table, keeping each customer's active months in Spark's state store.

    When a customer has a new active month, their contribution is retracted from all their old cells
    and added to their new ones. This also reassigns them when a late-arriving line puts them in an
    earlier cohort. Cells left empty are dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.last_table = SnapshotTable(
            spark, f"{self.folder}/retention", cohorts.RETENTION_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        activity_columns = {
            "month": month_start("invoice_date"),
            "salt": spark_partition_id() % _SALT_BUCKETS,
            "stamp": batch_timestamp(),
        }
        return (
            stream.filter(is_clean_and_dated())
            .select(
                "customer_id",
                *(expr.alias(name) for name, expr in activity_columns.items()),
            )
            .dropDuplicates(["customer_id", "month", "salt"])
            .groupBy("customer_id")
            .agg(
                F.expr("collect_set(struct(month, stamp)) AS seen"),
                F.max("stamp").alias("now"),
            )
            .selectExpr(
                "array_distinct(filter(seen, entry -> entry.stamp < now).month) AS known",
                "array_distinct(seen.month) AS months",
            )
            .filter("size(months) > size(known)")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.selectExpr(
            "stack(2, known, -1L, months, 1L) AS (months, active_customers)"
        )
        columns = [*cohorts.CELL_KEYS, "active_customers"]
        cells = (
            cohorts.explode_months(deltas)
            .select(*columns)
            .unionByName(self.read().select(*columns))
            .groupBy(*cohorts.CELL_KEYS)
            .agg(F.sum("active_customers").alias("active_customers"))
            .filter("active_customers > 0")
        )
        self.last_table.commit(batch_id, cohorts.retention_table(cells))


class ChurnSpells(StreamJob):
    """Maintains each customer's activity spells, which show when they churned and reactivated.

    A batch's purchase dates are merged with the same customers' stored spells, so a late line can
    bridge two spells. Session windows cannot do that without a watermark that drops late lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.spells = self.last_table = KeyedTable(
            spark,
            f"{self.folder}/spells",
            "customer_id string, spell_start date, spell_end date, "
            "line_count bigint, revenue double, is_last boolean",
            keys=["customer_id"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_spells = materialise(activity.daily_activity_spells(batch_df))
        existing_spells = self.spells.read(new_spells).drop("is_last")
        self.spells.commit(
            batch_id,
            activity.merge_spells(
                existing_spells.unionByName(new_spells), self.settings
            ),
        )

    def read(self) -> DataFrame:
        return activity.with_spell_outcome(self.spells.read(), self.settings)
