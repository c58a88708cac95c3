"""Tests for reports and model diagnostics using small hand-computed examples and invariants."""

import math
from datetime import date
from itertools import pairwise

import pytest

from repeatbuyer.analytics import (
    activity,
    campaigns,
    cohorts,
    dashboard,
    experiments,
    snapshots,
)
from repeatbuyer.models import diagnostics, evaluation
from repeatbuyer.models.churn import FEATURES
from repeatbuyer.models.validation import Snapshots
from repeatbuyer.sources.schemas import CAMPAIGN_ASSIGNMENTS_SCHEMA, CAMPAIGNS_SCHEMA
from tests.brute_force import pairwise_auc
from tests.builders import parse_ts, make_df, make_line
from tests.compare import assert_same_rows

PREDICTIONS_SCHEMA = (
    "customer_id string, churn_probability double, churn_actual boolean"
)


def create_purchases_df(spark, **purchases):
    """Build a DataFrame with one invoice line per customer and listed purchase date in 2011."""
    rows = [
        make_line(customer, when=f"2011-{day}")
        for customer, days in purchases.items()
        for day in days.split()
    ]
    return make_df(spark, rows)


def test_rolling_churn_starts_on_day_91_and_ends_with_a_purchase(spark):
    lines = create_purchases_df(spark, a="01-01 04-03", b="01-01 04-02", c="01-02")
    churn_by_date = {
        f"{row[0]}": row[1:] for row in activity.rolling_churn(lines).collect()
    }
    assert len(churn_by_date) == 374 and churn_by_date["2010-12-31"] == (
        0,
        0,
        0,
        0,
        None,
    )
    assert churn_by_date["2011-04-01"] == (3, 0, 0, 0, 0)
    assert churn_by_date["2011-04-02"] == (3, 1, 1, 0, 1 / 3)
    assert churn_by_date["2011-04-03"] == (3, 1, 1, 1, 1 / 3)
    assert churn_by_date["2011-12-09"] == (3, 3, 0, 0, 1)


def test_daily_and_monthly_flows_reconcile_with_totals(spark, shop):
    lines = make_df(spark, shop["invoice_lines"])
    for previous, current in pairwise(sorted(activity.rolling_churn(lines).collect())):
        assert (
            current.churned
            == previous.churned + current.newly_churned - current.won_back
        )
    for previous, (_, active, new, _, reactivated, lost) in pairwise(
        sorted(cohorts.monthly_customer_flows(lines).collect())
    ):
        assert active == previous.active_customers + new + reactivated - lost


def test_purchase_gap_statistics_aggregate_over_gaps_not_customers(spark):
    lines = create_purchases_df(
        spark, a="01-01 01-01 01-02 01-04 01-07", b="02-01 02-21", c="03-01"
    )
    segments = make_df(
        spark, list(zip("abc", "xxy")), "customer_id string, segment string"
    )
    assert activity.purchase_gaps(lines, segments).collect() == [
        ("x", 2, 4, 6.5, 2, 20)
    ]


def test_monthly_flows_count_lost_and_reactivated_customers_across_empty_month(spark):
    lines = create_purchases_df(spark, a="01-09 02-09 04-09", b="01-31", c="04-01")
    assert sorted(cohorts.monthly_customer_flows(lines).collect()) == [
        (parse_ts("2011-01-01"), 2, 2, 0, 0, 0),
        (parse_ts("2011-02-01"), 1, 0, 1, 0, 1),
        (parse_ts("2011-03-01"), 0, 0, 0, 0, 1),
        (parse_ts("2011-04-01"), 2, 1, 0, 1, 0),
    ]


def test_retention_curve_pools_only_completed_months(spark):
    lines = create_purchases_df(
        spark, a="09-01 11-01", b="10-01 11-01 12-01", c="10-02", d="12-01"
    )
    assert_same_rows(
        cohorts.retention_curve(cohorts.cohort_retention(lines)),
        [
            (0, 2, 3, 3, *[100.0] * 3),
            (1, 2, 3, 1, 100 / 3, 0.0, 50.0),
            (2, 1, 1, 1, *[100.0] * 3),
        ],
    )


def test_segment_forecast_applies_observed_transitions_and_preserves_customer_count(
    spark,
):
    dates = date(2011, 10, 31), date(2011, 11, 30)
    histories = {"a": ("New", "New"), "b": ("New", "Lapsed"), "c": (None, "New")}
    rows = [
        (c, day, s)
        for c, history in histories.items()
        for day, s in zip(dates, history)
        if s
    ]
    scored = make_df(spark, rows, "customer_id string, as_of_date date, segment string")
    forecast = {
        row[:2]: row[2]
        for row in snapshots.segment_forecast(scored, dates[1]).collect()
    }
    assert len(forecast) == 91 and sum(forecast.values()) == 3 * 13
    for horizon in range(13):
        assert (
            forecast[horizon, "New"]
            == 3 - forecast[horizon, "Lapsed"]
            == 2 / 2**horizon
        )


def test_pull_forward_averages_weekly_spend_over_entire_response_group(spark):
    lines = create_purchases_df(
        spark, a="10-30 11-01 11-07", b="10-24 11-08", c="10-31T10 11-02", d="01-01"
    )
    assert sorted(campaigns.pull_forward(lines).collect()) == [
        ("new_post", -1, 1, 1, 1, 1, 1),
        ("new_post", 0, 1, 1, 1, 1, 2),
        ("retained", -2, 1, 1, 1, 0.5, 1),
        ("retained", -1, 1, 1, 1, 0.5, 2),
        ("retained", 0, 1, 1, 2, 1, 4),
        ("retained", 1, 1, 1, 1, 0.5, 5),
    ]


@pytest.fixture
def experiment(spark):
    """Build an A/B test where spend doubles and treatment adds 3. One control never buys."""
    spend = {"a": (2, 7), "b": (4, 11), "c": (2, 4), "both": (9, 9)}
    lines = [
        make_line(customer, when=day, quantity=amount)
        for customer, amounts in spend.items()
        for day, amount in zip(("2011-01-15", "2011-02-15"), amounts)
    ]
    arms = {
        "treatment": ["a", "a", "b", "both"],
        "control": ["c", "idle", "both"],
        "no": ["a"],
    }
    assignments = [
        (1, customer, arm, None)
        for arm, customers in arms.items()
        for customer in customers
    ]
    campaign = (
        1,
        "x",
        date(2011, 1, 1),
        date(2011, 1, 31),
        date(2011, 2, 1),
        date(2011, 2, 28),
    )
    tables = [
        (lines,),
        ([campaign], CAMPAIGNS_SCHEMA),
        (assignments, CAMPAIGN_ASSIGNMENTS_SCHEMA),
    ]
    return [make_df(spark, *table) for table in tables]


def test_ab_test_uplift_includes_customers_without_purchases(experiment):
    standard_error = math.sqrt(8 / 2 + 8 / 2)
    expected = (1, 2, 2, 1.0, 0.5, 9.0, 2.0, 7.0, standard_error, 5.0)
    assert_same_rows(experiments.ab_test_uplift(*experiment), [expected])


def test_adjusting_for_pre_period_spend_recovers_treatment_effect(experiment):
    adjusted = experiments.adjusted_uplift(*experiment).first()
    assert adjusted == pytest.approx((1, 2, 2, 3, 0), abs=1e-6)


def test_mean_lifetime_equals_area_under_survival_curve(spark):
    customers = [("x", 110, 100, True), ("x", 20, 5, False), ("x", 130, 100, True)]
    customers += [("x", 400, 1, False), ("y", 5, 5, False)]
    schema = (
        "segment string, customer_age_days int, recency_days int, is_churned boolean"
    )
    curves = activity.survival_by_segment(make_df(spark, customers, schema))
    expected = [("x", 4, 2, 30, 10 + 20 * 0.75 + 335 * 0.375), ("y", 1, 0, None, 365.0)]
    assert_same_rows(activity.segment_lifetimes(curves), expected)


def test_lift_deciles_put_remainder_in_riskiest_decile_and_break_ties_by_id(spark):
    rows = [
        (customer, 0.5 if customer < "d" else 0.25, customer in "ac")
        for customer in "kjihgfedcba"
    ]
    deciles = sorted(
        evaluation.lift_deciles(make_df(spark, rows, PREDICTIONS_SCHEMA)).collect()
    )
    assert deciles[:2] == [(1, 2, 1, 0.5, 0.5, 2.75, 0.5), (2, 1, 1, 0.5, 1, 5.5, 1)]
    assert deciles[2:] == [(decile, 1, 0, 0.25, 0, 0, 1) for decile in range(3, 11)]


def test_threshold_metrics_flag_only_probabilities_above_threshold(spark):
    rows = [("a", 0.9, True), ("b", 0.6, False), ("c", 0.5, True), ("d", 0.01, False)]
    metrics = evaluation.threshold_metrics(make_df(spark, rows, PREDICTIONS_SCHEMA))
    metrics_by_threshold = {row[0]: row[1:] for row in metrics.collect()}
    assert len(metrics_by_threshold) == 19
    assert metrics_by_threshold[0.45] == (3, 2, 2 / 3, 1, 0.8)
    assert metrics_by_threshold[0.5] == (2, 1, 0.5, 0.5, 0.5)
    assert metrics_by_threshold[0.9] == (0, 0, 0, 0, 0)


def test_roc_auc_matches_pairwise_auc_across_range_partitions(spark, many_partitions):
    rows = [
        (str(n % 2), n * 7 % 90 / 90, n % 3 == 0 or n % 90 > 70) for n in range(600)
    ]
    auc_rows = evaluation.roc_auc(
        make_df(spark, rows, PREDICTIONS_SCHEMA), ["customer_id"]
    ).collect()
    assert len(auc_rows) == 2
    for group, _, _, auc in auc_rows:
        assert auc == pytest.approx(
            pairwise_auc(*zip(*(r[1:] for r in rows if r[0] == group)))
        )


def test_retention_targets_are_ranked_by_spend_at_risk(spark):
    rows = [("b", 100.0, 0.75, 4), ("a", 75.0, 1.0, 4), ("c", 200.0, 0.75, 4)]
    rows += [("loyal", 900.0, 0.5, 4), ("small", 50.0, 1.0, 3)]
    schema = (
        "customer_id string, monetary double, churn_probability double, m_score int"
    )
    extra_columns = [
        "'x' AS segment",
        "1 AS frequency",
        "int(churn_probability > 0.5) AS churn_predicted",
    ]
    scored = make_df(spark, rows, schema).selectExpr("*", *extra_columns)
    targets = dashboard.retention_targets(scored).drop(
        "segment", "monetary", "churn_probability"
    )
    assert sorted(targets.collect()) == [
        ("a", 2, 75, 0.75),
        ("b", 3, 75, 1),
        ("c", 1, 150, 0.5),
    ]


def test_leakage_audit_flags_both_positive_and_negative_predictors(spark):
    rows = [("a", 95, 1, 1.0, True), ("b", 99, 2, 3.0, True), ("c", 1, 3, 2.0, False)]
    schema = "customer_id string, recency_days int, frequency int, monetary double, label boolean"
    assert sorted(
        diagnostics.audit_leakage(make_df(spark, rows, schema)).collect()
    ) == [
        ("frequency", 0, 1, True, True),
        ("monetary", 0.5, 0.5, False, True),
        ("recency_days", 1, 1, True, False),
    ]


def test_feature_drift_flags_only_shifted_distributions(spark):
    def make_snapshot(min_frequency, unique_products):
        rows = [
            (
                str(n),
                min_frequency + n // 20,
                float(n),
                2.5,
                unique_products,
                n % 7,
                *[1 + n // 50] * 2,
            )
            for n in range(200)
        ]
        return make_df(
            spark,
            rows,
            "customer_id string" + "".join(f", {f} double" for f in FEATURES),
        )

    drift = diagnostics.compute_feature_drift(
        Snapshots(make_snapshot(65, 5), make_snapshot(115, 4))
    ).collect()
    drifted_features = {row.feature for row in drift if row.has_drifted}
    assert drifted_features == {"frequency", "f_score", "unique_products"}
    psi_by_feature = {row.feature: row.stability_index for row in drift}
    assert psi_by_feature["unique_products"] == pytest.approx(
        2 * 200 / 201 * math.log(401)
    )
    assert psi_by_feature["monetary"] == psi_by_feature["m_score"] == 0
