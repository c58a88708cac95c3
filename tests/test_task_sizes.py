"""Tests that the task count grows with the input while task size stays bounded."""

import pytest

from repeatbuyer import session
from repeatbuyer.models.validation import past_snapshots
from repeatbuyer.queries import maintenance, streams
from repeatbuyer.queries.common import read_lines
from tests.builders import add_file, make_line

TASK_LINES = 100


@pytest.fixture
def assert_small_tasks(spark, tmp_path, monkeypatch, configure, stages_of):
    monkeypatch.setattr(session, "TASK_LINES", TASK_LINES, raising=False)
    configure(
        {
            session.SHUFFLE_PARTITIONS_KEY: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lines = [make_line(str(n), str(n), "2011-01-05") for n in range(8 * TASK_LINES)]
    add_file(tmp_path, "invoice_lines", lines)

    def check(job):
        original_conf = spark.conf.getAll
        stages = stages_of(lambda: job(spark, str(tmp_path)))
        max_records_per_task = max(
            stage.shuffleReadRecords() / stage.numTasks() for stage in stages
        )
        # Each line yields up to four shuffle records: invoice, product, country and customer totals.
        assert 0 < max_records_per_task <= 4 * TASK_LINES
        assert spark.conf.getAll == original_conf

    return check


def test_customer_stream_state_partitions_scale_with_history(assert_small_tasks):
    assert_small_tasks(streams.stream_customer_metrics)


def test_task_limits_cap_split_size_and_preserve_stricter_settings(spark, configure):
    split_key = "spark.sql.files.maxPartitionBytes"
    assert session.compute_task_limits(spark, 0)[split_key] == 8 * 1024**2
    configure({split_key: "1m", session.SHUFFLE_PARTITIONS_KEY: "500"})
    assert not session.compute_task_limits(spark, 10**8).keys() & {
        split_key,
        session.SHUFFLE_PARTITIONS_KEY,
    }


def test_upsert_partitions_scale_with_load_size(assert_small_tasks):
    assert_small_tasks(maintenance.upsert_customers)


def test_publish_catalog_partitions_scale_with_line_count(
    assert_small_tasks, shop, tmp_path
):
    add_file(tmp_path, "saved_models", shop["saved_models"])
    assert_small_tasks(maintenance.publish_catalog)


def test_limit_rows_per_file_preserves_stricter_setting(spark, configure):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    configure({conf_key: "7"})
    with session.limit_rows_per_file(spark):
        assert spark.conf.get(conf_key) == "7"


def test_snapshot_partitions_scale_with_line_count(assert_small_tasks):
    assert_small_tasks(
        lambda spark, data_dir: past_snapshots(read_lines(spark, data_dir))
    )
