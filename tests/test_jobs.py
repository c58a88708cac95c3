"""Tests for batch job outputs and their idempotency across reruns and restarts."""

from datetime import date
from itertools import count

import pytest
from repeatbuyer.analytics.cohorts import cohort_retention
from repeatbuyer.plans.customer_upsert import (
    ChangedLoadError,
    CustomerTable,
    upsert_customers,
)
from repeatbuyer.plans.refresh import full_refresh
from repeatbuyer.queries import maintenance
from repeatbuyer.queries.common import prepare_landing_folder, read_lines
from repeatbuyer.sources.tables import Warehouse
from tests.builders import add_file, parse_ts, make_df, make_line


@pytest.fixture
def lines(spark, dirty_data):
    return read_lines(spark, dirty_data)


def test_reconciliation_passes_on_empty_tables(spark, idle_data):
    checks = maintenance.reconcile_marts(spark, idle_data).collect()
    assert [check.passed for check in checks] == [True] * 17


@pytest.fixture(scope="module")
def source(spark, tiny_data):
    return prepare_landing_folder(spark, tiny_data)


@pytest.fixture(scope="module")
def undisturbed(spark, source, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refresh")))
    return warehouse, full_refresh(source, warehouse, warehouse.path("exports"))


def test_upsert_accepts_incremental_input_but_rejects_changed_load(spark, tmp_path):
    upsert_customers(make_df(spark, [make_line(price=1.0)]), str(tmp_path))
    with pytest.raises(ChangedLoadError, match="2011-12-01"):
        upsert_customers(make_df(spark, [make_line(price=2.0)]), str(tmp_path))
    next_day_df = make_df(
        spark, [make_line(price=4.0, loaded_at=parse_ts("2011-12-02"))]
    )
    assert upsert_customers(next_day_df, str(tmp_path)).first().monetary == 5


def test_upsert_writes_only_affected_customers(spark, tmp_path):
    january = parse_ts("2011-01-31 23:00")
    february = parse_ts("2011-02-01")
    load_times = [("a", january), ("b", january), ("b", february)]
    rows = [
        make_line(customer_id, loaded_at=loaded_at)
        for customer_id, loaded_at in load_times
    ]
    upsert_customers(make_df(spark, rows), str(tmp_path))
    table = CustomerTable(spark, str(tmp_path))
    latest_batch_df = table.read_batches(table.batches()[1:])
    written_df = latest_batch_df.select("customer_id", "line_count", "frequency")
    assert written_df.collect() == [("b", 2, 1)]


def test_upsert_scans_input_twice_and_journal_once(spark, tmp_path, stages_of):
    lines_df = spark.read.parquet(
        add_file(tmp_path, "invoice_lines", [make_line()] * 1_000)
    )
    stages = stages_of(lambda: upsert_customers(lines_df, str(tmp_path / "target")))
    assert sum(stage.inputRecords() == 1_000 for stage in stages) == 3


def test_fingerprints_are_additive_across_runs_with_edge_cases_and_duplicates(
    spark, tmp_path
):
    # Synthetic data: purchases with null or empty fields, and a day without purchases.
    edge_cases = [
        make_line("", "", when=None, stock_code=None, country=None),
        make_line(),
        make_line(price=None),
    ]
    guest_line = make_line(None, loaded_at=parse_ts("2011-12-02"))
    for copies in (1, 3, 3):
        customers_df = upsert_customers(
            make_df(spark, [*edge_cases * copies, guest_line]), str(tmp_path)
        )
    totals_df = customers_df.select(
        "customer_id", "frequency", "unique_products", "monetary"
    )
    assert sorted(totals_df.collect()) == [("", 1, 0, 3.0), ("1", 1, 1, 3.0)]
    assert len(CustomerTable(spark, str(tmp_path)).batches()) == 2
    grouped_days = spark.read.parquet(str(tmp_path / "days")).groupBy("batch", "day")
    *_, purchases, hash_sums = zip(
        *sorted(grouped_days.sum("purchases", "hash_sum").collect())
    )
    assert purchases == (2, 0, 4) and hash_sums[1:] == (0, 2 * hash_sums[0])


def test_month_without_purchases_is_recorded_as_applied(spark, tmp_path):
    guest_lines = [
        make_line(None, loaded_at=parse_ts(day)) for day in ("2011-01-05", "2011-02-05")
    ]
    assert upsert_customers(make_df(spark, guest_lines), str(tmp_path)).isEmpty()
    assert (
        upsert_customers(
            make_df(spark, [*guest_lines, make_line()]), str(tmp_path)
        ).count()
        == 1
    )
    assert len(CustomerTable(spark, str(tmp_path)).batches()) == 3
