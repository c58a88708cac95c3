"""Tests for error-prone business rules, using small inputs with hand-calculated results."""

from datetime import date
from itertools import product

import pytest

from repeatbuyer import CampaignWindows, Settings
from repeatbuyer.analytics import (
    activity,
    campaigns,
    cancellations,
    cohorts,
    quality,
    rfm,
    staging,
)
from repeatbuyer.analytics.customers import customer_metrics
from repeatbuyer.sources.schemas import CAMPAIGNS_SCHEMA
from tests import brute_force
from tests.builders import parse_ts, make_df, make_line
from tests.compare import assert_same_rows


def collect_by_customer(df, *columns):
    return {row[0]: row[1:] for row in df.select("customer_id", *columns).collect()}


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    lines_df = make_df(
        spark,
        [
            make_line(invoice=invoice_no)
            for invoice_no in ("C5", "c5", " C5", "A5", None)
        ],
    )
    assert {
        row.invoice_no for row in staging.clean_transactions(lines_df).collect()
    } == {
        "c5",
        " C5",
        "A5",
    }


def test_null_quantity_has_clean_status_but_is_excluded_from_purchases(spark):
    lines_df = make_df(spark, [make_line(quantity=None)])
    assert quality.quality_summary(lines_df).collect() == [("clean", 1, 100.0)]
    assert staging.clean_transactions(lines_df).isEmpty()


def test_recency_uses_calendar_days_and_churn_starts_on_day_91(spark):
    timestamps = [
        "2011-12-08 23:59",
        "2011-09-10 00:01",
        "2011-09-09 23:59",
        "2011-12-11 08:00",
        None,
    ]
    lines_df = make_df(
        spark,
        [make_line(customer, when=ts) for customer, ts in zip("abcde", timestamps)],
    )
    assert collect_by_customer(
        customer_metrics(lines_df), "recency_days", "is_churned"
    ) == {
        "a": (1, False),
        "b": (90, False),
        "c": (91, True),
        "d": (-2, False),
        "e": (None, False),
    }


def test_settings_override_as_of_date_and_churn_threshold(spark):
    settings = Settings(as_of=date(2011, 7, 2), churn_days=30)
    customers_df = customer_metrics(
        make_df(spark, [make_line(when="2011-06-01 10:00")]), settings
    )
    assert collect_by_customer(customers_df, "recency_days", "is_churned") == {
        "1": (31, True)
    }


@pytest.mark.parametrize(
    "wrong",
    [
        {"as_of": date(2001, 1, 1)},
        {"churn_days": -1},
        {"test_share": 1},
        {"rfm_weights": (0, 0, 0)},
        {"source_format": "pdf"},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_revenue_is_summed_exactly_and_averaged_over_lines(spark):
    lines = [
        make_line("half cent", price=1.0),
        make_line("half cent", price=1.01),
        *[make_line("crumbs", price=0.001)] * 15,
        make_line("huge", quantity=10**13, price=1.0),
        *[make_line("huge", price=0.0004)] * 50,
        make_line("beyond 64 bits", quantity=2**62, price=100.0),
    ]
    metrics = collect_by_customer(
        customer_metrics(make_df(spark, lines)), "monetary", "avg_order_value"
    )
    assert metrics["half cent"] == (2.01, 1.0)
    assert metrics["crumbs"] == (0.02, 0.0)
    assert metrics["huge"][0] == 10_000_000_000_000.02
    assert metrics["beyond 64 bits"][0] == 100 * 2**62


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize("fortune", [{"quantity": 5 * 10**14}, {"price": 5e14}])
def test_sum_of_large_and_small_amounts_is_exact_in_any_order(spark, fortune, order):
    rows = [
        make_line(when="2011-11-05", **fortune),
        *[make_line(when="2011-11-05", price=0.01)] * 1_000,
    ]
    lines_df = make_df(spark, rows[::order]).coalesce(1)
    assert customer_metrics(lines_df).first().monetary == 500_000_000_000_010
    assert (
        campaigns.campaign_uplift(lines_df).first().post_revenue == 500_000_000_000_010
    )


def test_invoice_spanning_month_boundary_is_one_order_in_two_periods(spark):
    lines_df = make_df(
        spark, [make_line(when="2011-01-31 23:59"), make_line(when="2011-02-01 00:01")]
    )
    assert customer_metrics(lines_df).first().frequency == 1
    assert sorted(
        row.period_number for row in cohorts.cohort_orders(lines_df).collect()
    ) == [0, 1]


def test_retention_excludes_inactive_months_and_customers_with_null_dates(spark):
    first_purchases = [make_line(customer, when="2010-12-05") for customer in "abc"]
    lines_df = make_df(
        spark,
        [
            *first_purchases,
            make_line("a", when="2011-02-01"),
            make_line("undated", when=None),
        ],
    )
    assert sorted(cohorts.cohort_retention(lines_df).collect()) == [
        (parse_ts("2010-12-01"), "Dec 2010", 0, 3, 3, 100.0),
        (parse_ts("2010-12-01"), "Dec 2010", 2, 3, 1, 33.33),
    ]


def test_rfm_breaks_ties_by_lexicographic_id_with_larger_quartiles_first(spark):
    lines_df = make_df(
        spark, [make_line(customer) for customer in ("9", "10", "11", "8", "")]
    )
    assert collect_by_customer(rfm.rfm_scores(lines_df), "rfm_cell", "rfm_score") == {
        "": ("111", 1.0),
        "10": ("111", 1.0),
        "11": ("222", 2.0),
        "8": ("333", 3.0),
        "9": ("444", 4.0),
    }


def test_custom_weights_change_rfm_score(spark):
    lines_df = make_df(
        spark, [make_line("early", when="2011-01-01", price=9.0), make_line("late")]
    )
    scores_df = rfm.rfm_scores(lines_df, Settings(rfm_weights=(1, 0, 3)))
    assert collect_by_customer(scores_df, "rfm_cell", "rfm_score") == {
        "early": ("112", 1.75),
        "late": ("221", 1.25),
    }


def test_every_score_combination_maps_to_a_segment(spark):
    combinations = list(product((1, 2, 3, 4), (1, 2, 3, 4), (1, 2, 3, 4), (2, 3)))
    scores_df = make_df(
        spark, combinations, "r_score int, f_score int, m_score int, frequency int"
    )
    segments = {
        row[:4]: row[4] for row in scores_df.select("*", rfm.assign_segment()).collect()
    }
    assert set(segments.values()) == set(rfm.SEGMENTS)
    assert segments[3, 3, 3, 3] == "High Value"
    assert segments[4, 4, 2, 3] == "Loyal"
    assert segments[1, 3, 4, 3] == "At-Risk"
    assert segments[1, 2, 4, 2] == "Lapsed"
    assert segments[3, 2, 4, 2] == "Promising"
    assert segments[2, 2, 4, 2] == "New"
    assert segments[2, 2, 4, 3] == "Needs Attention"


def test_campaign_window_ends_at_start_of_last_day_unless_whole_end_days(spark):
    timestamps = ["2011-10-31 00:00", "2011-10-31 10:00", "2011-11-01 00:00"]
    lines_df = make_df(
        spark, [make_line(customer, when=ts) for customer, ts in zip("abc", timestamps)]
    )
    default_df = campaigns.campaign_uplift(lines_df)
    whole_days_df = campaigns.campaign_uplift(lines_df, Settings(whole_end_days=True))
    assert collect_by_customer(default_df, "campaign_response") == {
        "a": ("lapsed_post",),
        "c": ("new_post",),
    }
    assert collect_by_customer(whole_days_df, "campaign_response")["b"] == (
        "lapsed_post",
    )


@pytest.mark.parametrize("whole_end_days", [False, True])
def test_all_campaigns_uplift_matches_campaign_uplift_for_holiday(
    spark, shop, whole_end_days
):
    lines_df = make_df(spark, shop["invoice_lines"])
    settings = Settings(whole_end_days=whole_end_days)
    calendar_df = make_df(spark, shop["campaigns"], CAMPAIGNS_SCHEMA).filter(
        "campaign_name = 'holiday'"
    )
    uplift_df = campaigns.all_campaigns_uplift(lines_df, calendar_df, settings)
    assert_same_rows(
        uplift_df.drop("campaign_id"), campaigns.campaign_uplift(lines_df, settings)
    )


def test_line_counts_in_both_overlapping_windows(spark):
    windows = CampaignWindows(*(date(2011, month, 1) for month in (5, 7, 6, 8)))
    uplift_df = campaigns.campaign_uplift(
        make_df(spark, [make_line(price=2.5)]), Settings(campaign=windows)
    )
    assert uplift_df.collect() == [("1", 1, 2.5, 2.5, 1, 2.5, 2.5, 0, 0.0, "retained")]


def test_kaplan_meier_counts_censored_rows_as_at_risk_on_last_day(spark):
    observations = [("g", 1, True), ("g", 1, False), ("g", 2, False), ("g", 5, True)]
    durations_df = make_df(
        spark, observations, "group string, duration_days int, ended boolean"
    )
    assert sorted(activity.kaplan_meier(durations_df, "group").collect()) == [
        ("g", 1, 4, 1, 1, 0.75),
        ("g", 2, 2, 0, 1, 0.75),
        ("g", 5, 1, 1, 0, 0.0),
    ]


def test_cancellations_apply_lifo_without_carrying_excess_forward(spark):
    lines = [
        make_line(invoice="1", when="2011-01-01", quantity=5),
        make_line(invoice="2", when="2011-02-01", quantity=5),
        make_line(invoice="C1", when="2011-02-01", quantity=-7),
        make_line("other", invoice="C2", when="2011-01-01", quantity=-9),
        make_line("other", invoice="3", when="2011-03-01", quantity=5),
    ]
    net_rows = cancellations.net_purchases(make_df(spark, lines)).collect()
    assert {row.invoice_no: row.net_units for row in net_rows} == {
        "1": 3,
        "2": 0,
        "3": 5,
    }


def test_net_purchases_matches_brute_force(spark, shop, many_partitions):
    net_rows = cancellations.net_purchases(
        make_df(spark, shop["invoice_lines"])
    ).collect()
    expected = brute_force.remaining_units(shop["invoice_lines"])
    assert {row[:3]: row.net_units for row in net_rows} == expected
    assert any(0 < row.net_units < row.gross_units for row in net_rows)
