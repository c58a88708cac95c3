"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re

import pytest
from pyspark.sql.functions import expr

from repeatbuyer.analytics import campaigns, cohorts, rfm, staging
from repeatbuyer.analytics.customers import customer_metrics
from repeatbuyer.operators import joins
from repeatbuyer.queries import scoring
from repeatbuyer.queries.common import prepare_landing_folder, read_lines
from repeatbuyer.sources.invoice_files import read_invoice_folder
from repeatbuyer.sources.tables import read_input


@pytest.fixture
def lines(spark, dirty_data):
    return read_lines(spark, dirty_data)


@pytest.mark.parametrize(
    "analysis",
    [
        customer_metrics,
        cohorts.cohort_orders,
        cohorts.cohort_retention,
        campaigns.campaign_uplift,
    ],
)
def test_mart_scans_once_with_column_pruning_and_predicate_pushdown(
    lines, plan_of, analysis
):
    plan = plan_of(analysis(lines))
    (read_schema,) = re.findall(r"ReadSchema: .*", plan)
    (filters,) = re.findall(r"PushedFilters: .*", plan)
    assert "description" not in read_schema and "loaded_at" not in read_schema
    assert "IsNotNull(customer_id)" in filters and "GreaterThan(quantity,0)" in filters
    assert "Join" not in plan and "SinglePartition" not in plan


def test_campaign_date_filters_are_pushed_down(lines, plan_of):
    (filters,) = re.findall(
        r"PushedFilters: .*", plan_of(campaigns.campaign_uplift(lines))
    )
    assert "GreaterThanOrEqual(invoice_date,2011-09-02" in filters


def test_scoring_avoids_sorts_and_shuffles(spark, lines, dirty_data, plan_of):
    for scored_df in (rfm.rfm_segments(lines), scoring.churn_risk(spark, dirty_data)):
        assert not re.search("Exchange|Window|Sort|Python", plan_of(scored_df))


def test_normalise_avoids_python_udfs_and_shuffles(spark, dirty_data, plan_of):
    staged_df = staging.normalise(read_input(spark, dirty_data, "raw_lines"))
    assert not re.search("Exchange|Python", plan_of(staged_df))


def test_all_campaigns_uplift_uses_equi_join_and_date_pushdown(
    spark, lines, dirty_data, plan_of
):
    uplift_df = campaigns.all_campaigns_uplift(
        lines, read_input(spark, dirty_data, "campaigns")
    )
    assert not re.search("NestedLoop|Cartesian", plan_of(uplift_df))
    assert "GreaterThanOrEqual(invoice_date,2011-01-01" in plan_of(uplift_df)
    assert "LessThan(invoice_date,2012-01-01" in plan_of(uplift_df)


def test_ingested_records_are_not_joined_or_shuffled(
    spark, dirty_data, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(
        read_invoice_folder(spark, prepare_landing_folder(spark, dirty_data)).records
    )
    post_read_plan, _ = plan.split("MapInArrow", 1)
    assert "Generate" in post_read_plan
    assert not re.search("Exchange|Join", post_read_plan)


@pytest.mark.parametrize(
    "payload",
    [
        "repeat('x', 1000)",
        "sequence(1, 70)",
        "map(1, struct(array(repeat('x', 1000))))",
    ],
)
def test_broadcast_depends_on_measured_size(spark, configure, plan_of, payload):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    right_df = spark.range(100).withColumn("payload", expr(payload))
    for max_bytes, should_broadcast in ((200_000, True), (50_000, False)):
        joined_df = spark.range(10).join(
            joins.broadcast_if_small(right_df, max_bytes), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == should_broadcast
