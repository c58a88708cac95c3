"""Streaming metrics for active campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from repeatbuyer.analytics.campaigns import campaign_purchases
from repeatbuyer.analytics.experiments import arm_members
from repeatbuyer.functions.dates import as_date
from repeatbuyer.functions.money import line_revenue
from repeatbuyer.operators.joins import filter_by_keys
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.batch_tables import Ledger, SnapshotTable
from repeatbuyer.streaming.job import StreamJob

_MEMBER_KEYS = ["campaign_id", "customer_id"]
_MEMBER_DAY_KEYS = [*_MEMBER_KEYS, "sale_date"]


class CampaignTracker(StreamJob):
    """Maintains daily buyers, line counts and revenue by test arm for each campaign's post window.

    Customers in neither arm, or in both, are ``unassigned``. A ledger of customer purchase dates
    deduplicates buyers across batches, so each is counted once per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        campaigns: DataFrame,
        assignments: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.campaigns = campaigns
        self.assignments = assignments
        self.figures = SnapshotTable(
            spark,
            f"{self.folder}/daily_figures",
            "campaign_id bigint, arm string, sale_date date, "
            "buyers bigint, line_count bigint, revenue double",
        )
        self.visits = self.last_table = Ledger(
            spark,
            f"{self.folder}/visits",
            "campaign_id bigint, customer_id string, sale_date date",
            # Lead with the date so that lookups skip the Parquet pages of finished campaigns.
            keys=["sale_date", *_MEMBER_KEYS],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by customer and day so that hot customers do not skew the joins below.
        daily_purchases = materialise(
            campaign_purchases(batch_df, self.campaigns, ["post"], self.settings)
            .groupBy(*_MEMBER_KEYS, as_date("invoice_date").alias("sale_date"))
            .agg(count("*").alias("line_count"), F.sum(line_revenue()).alias("revenue"))
        )
        existing_visits = self.visits.read(daily_purchases)
        visits = materialise(
            daily_purchases.join(
                existing_visits.withColumn("buyers", lit(0)), _MEMBER_DAY_KEYS, "left"
            )
            .join(
                arm_members(
                    filter_by_keys(self.assignments, daily_purchases, _MEMBER_KEYS)
                ),
                _MEMBER_KEYS,
                "left",
            )
            .fillna({"buyers": 1, "arm": "unassigned"})
        )
        daily_metrics = (
            self.figures.read()
            .unionByName(visits.drop("customer_id"))
            .groupBy("campaign_id", "arm", "sale_date")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("buyers", "line_count", "revenue")
                )
            )
        )
        self.figures.commit(batch_id, daily_metrics)
        self.visits.commit(batch_id, visits.filter("buyers = 1"))

    def read(self) -> DataFrame:
        return self.figures.read()
