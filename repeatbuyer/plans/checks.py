"""Reconciliation checks across the stored analytics tables.

Each table is overwritten in full, but an interrupted build can leave a mix of tables from two
different runs. These checks detect that by comparing build ids, row counts and checksums of the
columns that two tables share.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64, zeroifnull

from repeatbuyer.analytics.cohorts import retention_from_orders
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.plans import marts
from repeatbuyer.session import run_concurrently
from repeatbuyer.sources.tables import Warehouse


class ReconciliationError(RuntimeError):
    """Raised when stored tables are inconsistent with each other."""


def reconcile_marts(warehouse: Warehouse) -> DataFrame:
    """Return one row per check with the table's ``actual`` value, the ``expected`` value derived
    from its upstream table, and whether the check ``passed``.
    """
    customers, orders, scores, retention, uplift, segments = map(
        warehouse.read, marts.MARTS
    )
    cohorts = orders.select("customer_id", "cohort_month").distinct()
    buyers = uplift.select("customer_id")
    comparisons = [
        (marts.SCORES_TABLE, "customers", customers, scores),
        (marts.SEGMENTS_TABLE, "customers", customers, segments),
        (marts.SEGMENTS_TABLE, "scores", scores, segments),
        (marts.COHORT_ORDERS_TABLE, "customers", customers, cohorts),
        (marts.RETENTION_TABLE, "cells", retention_from_orders(orders), retention),
        (
            marts.UPLIFT_TABLE,
            "customers",
            buyers.join(customers, "customer_id", "semi"),
            buyers,
        ),
    ]
    result_pairs = run_concurrently(
        warehouse.spark,
        *(partial(_compare_counts_and_checksums, *args) for args in comparisons),
    )
    results = [result for pair in result_pairs for result in pair]
    expected_build = warehouse.build_of(marts.CUSTOMERS_TABLE)
    for table in marts.MARTS[1:]:
        results.append(
            (table, "other_builds", 0, int(warehouse.build_of(table) != expected_build))
        )
    schema = "table_name string, figure string, expected bigint, actual bigint"
    report = create_local_df(warehouse.spark, results, schema)
    return report.selectExpr("*", "actual = expected AS passed")


def require_checks_passed(report: DataFrame) -> None:
    """Raise ``ReconciliationError`` if any check from ``reconcile_marts`` failed."""
    failures = [
        f"{row.table_name} has {row.figure} {row.actual} instead of {row.expected}"
        for row in report.filter("NOT passed").collect()
    ]
    if failures:
        raise ReconciliationError("; ".join(failures))


def _compare_counts_and_checksums(
    table: str, figure: str, source: DataFrame, rows: DataFrame
) -> list[tuple]:
    """Return both DataFrames' row counts and order-independent checksums of their shared columns."""
    shared_cols = [name for name in rows.columns if name in source.columns]
    hash_sum = zeroifnull(F.sum(xxhash64(*shared_cols).cast("decimal(28,0)")))
    agg_exprs = (count("*"), pmod(hash_sum, lit(2**62)).cast("bigint"))
    expected, actual = (df.agg(*agg_exprs).first() for df in (source, rows))
    return [
        (table, *result) for result in zip([figure, f"{figure}_hash"], expected, actual)
    ]
