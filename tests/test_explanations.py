"""Tests for churn feature contributions and campaign arm balance, with hand-calculated results."""

import math
from datetime import date

from repeatbuyer.analytics.experiments import arm_balance
from repeatbuyer.models.churn import churn_drivers
from repeatbuyer.models.linear import LinearModel, Term
from repeatbuyer.sources.schemas import CAMPAIGN_ASSIGNMENTS_SCHEMA, CAMPAIGNS_SCHEMA
from tests.builders import make_df, make_line
from tests.compare import assert_same_rows

FEATURES_SCHEMA = (
    "customer_id string, frequency bigint, monetary double, customer_age_days bigint"
)


def test_contributions_are_summed_per_feature_with_ties_broken_by_name(spark):
    customers_df = make_df(spark, [("a", 3, 50.0, 10)], FEATURES_SCHEMA)
    terms = (
        Term("monetary", 10.0, 20.0, 0.5),
        Term("frequency", 1.0, 0.0, 1.0),
        Term("customer_age_days", 20.0, 5.0, 1.5),
        Term("frequency", 1.0, 4.0, -2.0),
    )
    expected = [
        ("a", "frequency", 3.0, 1.0, 1, 0.5),
        ("a", "monetary", 50.0, 1.0, 2, 0.5),
        ("a", "customer_age_days", 10.0, -3.0, 3, 0.5),
    ]
    assert_same_rows(churn_drivers(customers_df, LinearModel(1.0, terms)), expected)
    assert churn_drivers(customers_df, LinearModel(1.0)).isEmpty()


def test_arm_balance_uses_only_lines_dated_before_launch(spark):
    campaign_dates = (
        date(2011, 5, 1),
        date(2011, 5, 31),
        date(2011, 6, 1),
        date(2011, 6, 30),
    )
    assignments = [("a", "treatment"), ("a", "treatment"), ("b", "treatment")]
    assignments += [("c", "control"), ("never", "control")]
    lines = [
        make_line("a", "1", "2011-05-31 23:59", price=10.0),
        make_line("a", "2", "2011-06-01 00:00", price=500.0),
        make_line("b", "3", "2011-05-29 08:00", price=20.0),
        make_line("c", "4", "2011-05-22 08:00", price=10.0),
        make_line("c", "5", None, price=500.0),
    ]
    balance_df = arm_balance(
        make_df(spark, lines),
        make_df(spark, [(1, "summer", *campaign_dates)], CAMPAIGNS_SCHEMA),
        make_df(
            spark,
            [(1, *assignment, None) for assignment in assignments],
            CAMPAIGN_ASSIGNMENTS_SCHEMA,
        ),
    )
    expected = [
        (1, "recency_days", 2, 1, 2.0, 10.0, None),
        (1, "frequency", 2, 2, 1.0, 0.5, 1.0),
        (1, "monetary", 2, 2, 15.0, 5.0, 10 / math.sqrt(50)),
    ]
    assert_same_rows(balance_df, expected)
