"""Export job that writes the four dashboard tables as CSV extracts."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from repeatbuyer.analytics.cohorts import CELL_KEYS
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.plans.marts import RETENTION_TABLE, SEGMENTS_TABLE, UPLIFT_TABLE
from repeatbuyer.plans.training import PREDICTIONS_TABLE
from repeatbuyer.session import run_concurrently
from repeatbuyer.sources.extracts import read_extract, write_extract
from repeatbuyer.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Maps each exported table to its control total column, which recipients sum to verify their copy.
CHECK_COLUMNS = {
    SEGMENTS_TABLE: "monetary",
    RETENTION_TABLE: "retention_rate",
    PREDICTIONS_TABLE: "churn_probability",
    UPLIFT_TABLE: "post_revenue",
}


def export_dashboard(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Export the warehouse's dashboard tables; see ``export_tables``."""
    tables = {name: warehouse.read(name) for name in CHECK_COLUMNS}
    return export_tables(warehouse.spark, tables, export_dir)


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], export_dir: str
) -> DataFrame:
    """Overwrite the extract at ``<export_dir>/<name>`` for each dashboard table.

    The retention extract is a single file sorted by cohort and period. Returns a manifest with each
    extract's row count, header and control total, read back from the written files.
    """

    def export_table(name: str) -> tuple[str, int, str, float]:
        path = f"{export_dir.rstrip('/')}/{name}"
        df = tables[name]
        if name == RETENTION_TABLE:
            df = df.coalesce(1).sortWithinPartitions(*CELL_KEYS)
        write_extract(df, path)
        exported_df = read_extract(spark, path)
        total_expr = zeroifnull(F.sum(col(CHECK_COLUMNS[name]).cast("double")))
        row_count, check_total = exported_df.agg(count("*"), total_expr).first()
        log.info("Exported %d rows to %s", row_count, path)
        return name, row_count, ",".join(exported_df.columns), check_total

    manifest = run_concurrently(
        spark, *(partial(export_table, name) for name in tables)
    )
    schema = "table_name string, row_count bigint, header string, check_total double"
    return create_local_df(spark, manifest, schema)
