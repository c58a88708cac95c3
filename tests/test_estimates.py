"""Tests that approximate queries meet error bounds and ignore duplicates and row order."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from repeatbuyer import Settings
from repeatbuyer.analytics import cohorts, estimates
from repeatbuyer.analytics.customers import DISTINCT_COUNTS, customer_metrics
from repeatbuyer.queries import approximate
from tests.compare import assert_same_rows, get_reference_df


@pytest.fixture(params=["small_data", "dirty_data", "idle_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return invoice lines with cardinalities too high for sketches to count exactly.

    This applies to both the number of customers and the order count of one skewed customer.
    """
    return spark.range(120_000).selectExpr(
        "if(id % 3 = 0, '', string(pmod(hash(id), 30000))) AS customer_id",
        "string(id) AS invoice_no",
        "string(id % 5000) AS stock_code",
        "string(NULL) AS country",
        "CAST(DATE '2011-01-01' + pmod(hash(id, 1), 100) AS timestamp_ntz) AS invoice_date",
        "1L AS quantity",
        "1D AS unit_price",
    )


@pytest.fixture(scope="module")
def repeated_crowd(crowd):
    return crowd.union(crowd.where("stock_code < '3'")).repartition(1, "stock_code")


def assert_within_tolerance(estimate, exact, rel_tol, abs_tol):
    assert len(estimate) == len(exact)
    assert np.all(np.abs(estimate - exact) <= np.maximum(rel_tol * exact, abs_tol))
    assert np.all((estimate == 0) == (exact == 0))


def to_indexed_pandas(df, *keys):
    return df.toPandas().set_index(list(keys)).sort_index()


def test_high_cardinality_customer_metrics_are_within_tolerance(crowd, repeated_crowd):
    count_cols = list(DISTINCT_COUNTS)
    estimated_pdf = to_indexed_pandas(
        estimates.approx_customer_metrics(crowd), "customer_id"
    )
    exact_pdf = to_indexed_pandas(customer_metrics(crowd), "customer_id")
    assert_within_tolerance(estimated_pdf[count_cols], exact_pdf[count_cols], 0.05, 1)
    assert estimated_pdf.drop(columns=count_cols).equals(
        exact_pdf.drop(columns=count_cols)
    )
    with_duplicates_pdf = to_indexed_pandas(
        estimates.approx_customer_metrics(repeated_crowd), "customer_id"
    )
    assert with_duplicates_pdf[count_cols].equals(estimated_pdf[count_cols])


def test_large_cohorts_have_exact_sizes_and_active_counts_within_tolerance(
    crowd, repeated_crowd
):
    retention_df, with_duplicates_df = (
        estimates.approx_cohort_retention(estimates.cohort_sketches(lines_df))
        for lines_df in (crowd, repeated_crowd)
    )
    estimated_pdf = to_indexed_pandas(retention_df, *cohorts.CELL_KEYS)
    exact_pdf = to_indexed_pandas(cohorts.cohort_retention(crowd), *cohorts.CELL_KEYS)
    assert estimated_pdf["cohort_size"].equals(exact_pdf["cohort_size"])
    assert_within_tolerance(
        estimated_pdf["active_customers"], exact_pdf["active_customers"], 0.05, 2
    )
    assert_same_rows(with_duplicates_df, retention_df)


def assert_rolling_counts(estimated_df, purchases_pdf):
    def count_active_customers(row):
        days_ago = (pd.Timestamp(row.as_of_date) - purchases_pdf["sale_date"]).dt.days
        return purchases_pdf["customer_id"][
            days_ago.between(0, row.window_days)
        ].nunique()

    rows = estimated_df.collect()
    exact = np.array([count_active_customers(row) for row in rows])
    assert_within_tolerance(
        np.array([row.active_customers for row in rows]), exact, 0.05, 2
    )


def test_rolling_active_customers_are_within_tolerance_on_every_trading_day(
    spark, data_dir
):
    estimated_df = approximate.approx_rolling_active_customers(spark, data_dir)
    assert (
        estimated_df.select("as_of_date", "window_days").distinct().count() == 374 * 3
    )
    assert_rolling_counts(estimated_df, get_reference_df(data_dir, "purchase_days"))


def test_custom_rolling_windows_are_within_tolerance_at_high_cardinality(
    crowd, repeated_crowd
):
    settings = Settings(trading_start=date(2011, 3, 25), as_of=date(2011, 4, 20))
    estimated_df, with_duplicates_df = (
        estimates.approx_rolling_active_customers(
            lines_df, settings, limits=(0, 1, 7, 8, 64)
        )
        for lines_df in (crowd, repeated_crowd)
    )
    purchases_pdf = crowd.selectExpr(
        "customer_id", "invoice_date AS sale_date"
    ).toPandas()
    assert_rolling_counts(estimated_df, purchases_pdf)
    assert_same_rows(with_duplicates_df, estimated_df)


def test_order_value_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    orders_pdf = get_reference_df(data_dir, "invoice_totals").dropna(
        subset="order_date"
    )
    values_by_month = dict(
        list(
            orders_pdf.groupby(orders_pdf["order_date"].dt.to_period("M"))[
                "order_value"
            ]
        )
    )
    estimated = approximate.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(values_by_month)
    for row in estimated:
        values = values_by_month[pd.Period(row.order_month, "M")]
        assert row.order_count == len(values)
        for name, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            ranks = 1 + np.flatnonzero(
                np.isclose(np.sort(values), row[name], rtol=1e-12)
            )
            assert np.abs(ranks - quantile * len(values)).min() <= 1 + len(values) / 200
