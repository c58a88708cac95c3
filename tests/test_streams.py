"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

from functools import partial
from pathlib import Path

import pytest

from repeatbuyer.analytics.customers import customer_metrics
from repeatbuyer.sources.schemas import INVOICE_LINES_SCHEMA, INVOICE_REVISIONS_SCHEMA
from repeatbuyer.sources.tables import MissingColumnsError, input_path
from repeatbuyer.streaming.campaigns import CampaignTracker
from repeatbuyer.streaming.customers import (
    ChurnSpells,
    CohortRetention,
    CustomerMetrics,
)
from repeatbuyer.streaming.ingest import LineDeduplicator, FileLoader, QualityMonitor
from repeatbuyer.streaming.job import read_table_stream
from repeatbuyer.streaming.revisions import LatestRevisions
from tests.builders import add_file, parse_ts, make_csv_bytes, make_df, make_line

JOBS = {
    "stream_quality_monitor": QualityMonitor,
    "stream_distinct_lines": LineDeduplicator,
    "stream_customer_metrics": CustomerMetrics,
    "stream_cohort_retention": CohortRetention,
    "stream_churn_spells": ChurnSpells,
    "stream_latest_revisions": LatestRevisions,
    "stream_campaign_tracking": CampaignTracker,
}


def crash_before_commit(job, stream_df):
    """Run one micro-batch and fail after its tables are written but before Spark commits it."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("stopped by the test")

    job.apply = apply_and_fail
    with pytest.raises(Exception, match="stopped by the test"):
        job.catch_up(stream_df)


def iter_batch_results(spark, job, tmp_path, *batches):
    for rows in batches:
        path = add_file(tmp_path, "invoice_lines", rows)
        yield sorted(
            job.catch_up(read_table_stream(spark, path, INVOICE_LINES_SCHEMA)).collect()
        )


def test_new_customers_use_two_shuffles_and_compact_state_keys(
    spark, tmp_path, stages_of
):
    path = add_file(
        tmp_path, "invoice_lines", [make_line(str(n)) for n in range(100)] * 5
    )
    job = CustomerMetrics(spark, str(tmp_path / "job"))
    job.state_partitions = 1
    stages = stages_of(
        lambda: job.catch_up(read_table_stream(spark, path, INVOICE_LINES_SCHEMA))
    )
    shuffle_counts = [
        stage.shuffleWriteRecords() for stage in stages if stage.shuffleWriteRecords()
    ]
    # Per customer, four rows (invoice, product, country, totals) update state and one is emitted.
    assert shuffle_counts == [400, 100]
    state_df = spark.read.format("statestore").load(str(tmp_path / "job/checkpoint"))
    assert len(state_df.select("key.*").columns) == 2


def test_streaming_customer_metrics_match_batch_on_edge_cases_and_duplicates(
    spark, tmp_path
):
    # Synthetic data: identical, empty and null values in all counted columns.
    edge_cases = [
        make_line("a", "x", stock_code="x", country="x"),
        make_line("a", "px", stock_code="ix", country="\U0001f600"),
        make_line("", "", stock_code="", country=""),
        make_line("b", when=None, stock_code=None, country=None),
    ]
    invalid_lines = [
        make_line(None),
        make_line("c", None),
        make_line("c", quantity=None),
        make_line("c", price=None),
    ]
    job = CustomerMetrics(spark, str(tmp_path / "job"))
    first_result, _, final_result = iter_batch_results(
        spark, job, tmp_path, invalid_lines, edge_cases[1:], edge_cases * 2
    )
    assert first_result == []
    assert final_result == sorted(
        customer_metrics(make_df(spark, edge_cases[1:] + edge_cases * 2)).collect()
    )


def test_late_arriving_line_merges_two_churn_spells(spark, tmp_path):
    job = ChurnSpells(spark, str(tmp_path / "job"))
    initial_batch = [make_line(when="2011-01-01"), make_line(when="2011-06-30")]
    late_batch = [make_line(when="2011-04-01")]
    before, after = iter_batch_results(spark, job, tmp_path, initial_batch, late_batch)
    assert [spell.outcome for spell in before] == ["won_back", "churned"]
    assert [(spell.line_count, spell.outcome) for spell in after] == [(3, "churned")]


def test_late_arriving_line_reassigns_customer_and_removes_empty_cohort(
    spark, tmp_path
):
    job = CohortRetention(spark, str(tmp_path / "job"))
    batches = (
        [make_line(when="2011-03-01")],
        [make_line(None)],
        [make_line(when="2011-01-31")],
    )
    cohort_periods = [
        [(row.cohort_label, row.period_number) for row in result]
        for result in iter_batch_results(spark, job, tmp_path, *batches)
    ]
    assert cohort_periods == [
        [("Mar 2011", 0)],
        [("Mar 2011", 0)],
        [("Jan 2011", 0), ("Jan 2011", 2)],
    ]


def test_revised_invoice_value_preserves_precision_for_extreme_prices(spark, tmp_path):
    items_by_total = {
        123.45: [(1_000, 0.12345)],
        40.0: [(1_000_000, 0.00004)],
        3e14: [(3, 1e14), (None, 1.0), (1, None)],
        0.3: [(2**62, 1e300), (3, 0.1), (-(2**62), 1e300)],
    }
    new_lines = (
        [make_line(quantity=n, price=price) for n, price in items]
        for items in items_by_total.values()
    )
    common_fields = (parse_ts("2011-12-01"), "replace", None, None, None)
    revisions = [
        (i, str(i), *common_fields, lines) for i, lines in enumerate(new_lines)
    ]
    path = add_file(tmp_path, "invoice_revisions", revisions)
    stream_df = read_table_stream(spark, path, INVOICE_REVISIONS_SCHEMA)
    invoices_df = LatestRevisions(spark, str(tmp_path / "job")).catch_up(stream_df)
    assert [row.invoice_value for row in sorted(invoices_df.collect())] == list(
        items_by_total
    )


def test_small_state_uses_few_partitions_and_preserves_session_config(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "300"})
    original_conf = spark.conf.getAll
    job = QualityMonitor(spark, str(tmp_path / "job"))
    (counts,) = iter_batch_results(spark, job, tmp_path, [make_line(), make_line()])
    assert [row.n for row in counts] == [2]
    assert (
        len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*")))
        == job.state_partitions
    )
    assert spark.conf.getAll == original_conf


def test_running_stream_processes_new_files(spark, tmp_path):
    job = CustomerMetrics(spark, str(tmp_path / "job"))
    path = add_file(tmp_path, "invoice_lines", [make_line(invoice="1")])
    query = job.start(
        read_table_stream(spark, path, INVOICE_LINES_SCHEMA), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        # Write to a staging directory and rename, so the stream never reads a partial file.
        staging_dir = add_file(
            tmp_path / "new", "invoice_lines", [make_line(invoice="2")]
        )
        (new_file,) = Path(staging_dir).iterdir()
        new_file.rename(Path(path, "arrival.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().first().frequency == 2


def test_loader_ingests_exactly_once_and_skips_invalid_files(
    spark, tmp_path, stopping_at
):
    landing_dir = tmp_path / "landing [1]"
    landing_dir.mkdir()
    make_loader = partial(FileLoader, spark, str(tmp_path / "job"), str(landing_dir))
    valid_csv = make_csv_bytes([("1",)])

    (landing_dir / "1.csv").write_bytes(valid_csv)
    with stopping_at("stg_transactions"):
        make_loader().catch_up(make_loader().watch())
    crash_before_commit(make_loader(), make_loader().watch())
    new_files = {
        "2.csv": b"Country\n",
        "3.csv": b"",
        "4.csv": valid_csv,
        "a b.csv": valid_csv,
    }
    for name, content in new_files.items():
        (landing_dir / name).write_bytes(content)

    loader = make_loader()
    staged_df = loader.catch_up(loader.watch(files_per_batch=2))
    assert sorted(str(row.file_id) for row in staged_df.collect()) == ["1", "4", "None"]
    rejected = sorted(row[:2] for row in loader.rejected_files().collect())
    assert rejected == [("2.csv", "missing_columns"), ("3.csv", "empty")]


def test_stream_validates_path_and_schema_but_allows_empty_directory(
    spark, dirty_data, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_table_stream(spark, str(tmp_path / "absent"), INVOICE_LINES_SCHEMA)
    with pytest.raises(MissingColumnsError):
        read_table_stream(
            spark, input_path(dirty_data, "campaigns"), INVOICE_LINES_SCHEMA
        )
    (tmp_path / "lines").mkdir()
    empty_stream_df = read_table_stream(
        spark, str(tmp_path / "lines"), INVOICE_LINES_SCHEMA
    )
    assert (
        CustomerMetrics(spark, str(tmp_path / "job"))
        .catch_up(empty_stream_df)
        .isEmpty()
    )
