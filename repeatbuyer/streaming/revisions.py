"""Track the latest state of revised invoices, handling duplicate and out-of-order revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from repeatbuyer.analytics.revisions import (
    valid_revisions,
    winning,
    with_invoice_figures,
)
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.batch_tables import KeyedTable
from repeatbuyer.streaming.job import StreamJob

_STATE_COLUMNS = (
    "revision_id",
    "revised_at",
    "change_type",
    "customer_id",
    "line_count",
    "invoice_value",
)


class LatestRevisions(StreamJob):
    """Maintains one row per revised invoice with its latest revision and valid revision count.

    The latest revisions are also in Spark's state store, so a batch never reads the table. A voided
    invoice keeps its row as a tombstone, which prevents an older revision from restoring it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.last_table = KeyedTable(
            spark,
            f"{self.folder}/revised_invoices",
            "invoice_no string, revision_id bigint, revised_at timestamp_ntz, change_type string, "
            "customer_id string, line_count bigint, invoice_value double, revisions bigint",
            keys=["invoice_no"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_invoice_figures(valid_revisions(stream))
            .select("invoice_no", *_STATE_COLUMNS)
            .dropDuplicates(["invoice_no", "revision_id"])
            .groupBy("invoice_no")
            .agg(
                winning(*_STATE_COLUMNS).alias("winner"), count("*").alias("revisions")
            )
            .select("invoice_no", "winner.*", "revisions")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.last_table.commit(batch_id, batch_df)
