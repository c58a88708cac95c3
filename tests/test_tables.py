"""Tests that table writes are atomic and that data round-trips unchanged."""

from types import SimpleNamespace

import pytest

from repeatbuyer import session
from repeatbuyer.sources.extracts import read_extract, write_extract
from repeatbuyer.sources.folders import Folder
from repeatbuyer.sources.tables import MissingColumnsError, Warehouse
from tests.builders import parse_ts, make_df
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_table_can_be_replaced_with_data_derived_from_itself(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name]"))
    warehouse.replace("numbers", spark.range(5))
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 2"))
    assert_same_rows(warehouse.read("numbers"), [(3,), (4,)])
    assert warehouse.row_counts == {"numbers": 2}


def test_interrupted_write_preserves_existing_table(spark, warehouse, stopping_at):
    warehouse.replace("numbers", spark.range(5))
    with stopping_at("numbers"):
        warehouse.replace("numbers", spark.range(9))
    assert warehouse.read("numbers").count() == 5


def test_failure_between_renames_preserves_existing_table(
    spark, warehouse, monkeypatch
):
    warehouse.replace("numbers", spark.range(5))
    original_move_to = Folder.move_to

    def fail_on_commit_rename(folder, target):
        if "_unfinished" in folder.path:
            raise OSError("stopped")
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", fail_on_commit_rename)
        warehouse.replace("numbers", spark.range(9))
    assert warehouse.read("numbers").count() == 5
    assert warehouse.replace("numbers", spark.range(9)).count() == 9


def test_read_errors_name_missing_table_or_columns(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="numbers"):
        warehouse.read("numbers")
    warehouse.replace("numbers", spark.range(5))
    with pytest.raises(MissingColumnsError, match="key, value"):
        warehouse.read("numbers", f"id bigint, {KEY_VALUE_SCHEMA}")


def test_extract_round_trips(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        "a,b",
        '"',
        '""',
        "two\nlines",
        "c\r\nd",
        "back\\",
        "\U0001f600",
    ]
    rows = [
        (text, 0.1 + 0.2, parse_ts("2011-03-13 02:30:00.000001"), True)
        for text in texts
    ]
    df = make_df(
        spark, [*rows, (None,) * 4], "a string, b double, c timestamp_ntz, d boolean"
    )
    path = str(tmp_path / "odd [name]")
    write_extract(df.union(df), path)
    write_extract(df, path)
    assert_same_rows(read_extract(spark, path, df.schema), df)


def test_extract_distinguishes_null_from_empty_string(spark, tmp_path):
    write_extract(
        make_df(spark, [(None, 1), ("", 2)], KEY_VALUE_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
    )
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert part_file.read_text() == 'key,value\n,1\n"",2\n'


def mock_cluster_session(conf):
    """Return a mock of a cluster SparkSession with no checkpoint directory set yet."""
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        session.get_shared_folder(
            mock_cluster_session({session.CHECKPOINT_DIR_KEY: "/all"})
        )
        == "/all"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_folder(mock_cluster_session({}))


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, configure):
    configure({session.SHUFFLE_PARTITIONS_KEY: "3"})
    session.configure_shuffle_partitions(spark, 2**40)
    assert spark.conf.get(session.SHUFFLE_PARTITIONS_KEY) == "3"
    spark.conf.unset(session.SHUFFLE_PARTITIONS_KEY)
    session.configure_shuffle_partitions(spark, 2**40)
    assert spark.conf.get(session.SHUFFLE_PARTITIONS_KEY) == "16384"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
