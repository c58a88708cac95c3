"""Tests that distributed operators match the single-partition window functions they replace."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ntile, spark_partition_id
from repeatbuyer.operators.running import with_floored_balance, with_running_sums
from repeatbuyer.operators.tiles import equal_tiles, with_tiles
from tests.builders import make_df
from tests.compare import assert_same_rows

SORT_EXPRESSIONS = {"by_spread": "spread", "by_tied": "-tied", "by_nothing": "0"}


def create_readings_df(spark, num_rows):
    rng = random.Random(num_rows)
    rows = [
        (str(i), rng.choice("aaab"), rng.gauss(), rng.choice([1, 1, 1, 0, 2, None]))
        for i in range(num_rows)
    ]
    return make_df(spark, rows, "id string, kind string, spread double, tied bigint")


def add_ntile_columns(df, num_tiles, *partition_cols):
    def build_ntile(sort_expr):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.expr(sort_expr).asc_nulls_last(), "id"
        )
        return ntile(num_tiles).over(window)

    return df.withColumns(
        {name: build_ntile(expr) for name, expr in SORT_EXPRESSIONS.items()}
    )


@pytest.mark.parametrize("size", [0, 1, 3, 4, 7, 502])
def test_tiles_match_ntile(spark, size):
    df = create_readings_df(spark, size)
    assert_same_rows(
        with_tiles(df, SORT_EXPRESSIONS, equal_tiles(4), "id"), add_ntile_columns(df, 4)
    )


def test_tiles_are_exact_when_input_exceeds_sample_size(spark):
    df = create_readings_df(spark, 6_000)
    tiled_df = with_tiles(
        df, SORT_EXPRESSIONS, equal_tiles(10), "id", group="kind", sample_size=300
    )
    assert_same_rows(tiled_df, add_ntile_columns(df, 10, "kind"))


def test_tiles_recover_from_unrepresentative_sample(spark, monkeypatch):
    monkeypatch.setattr("repeatbuyer.operators.tiles._MARGIN_DEVIATIONS", 1)
    df = create_readings_df(spark, 1_000)
    tiled_df = with_tiles(df, SORT_EXPRESSIONS, equal_tiles(4), "id", sample_size=300)
    assert_same_rows(tiled_df, add_ntile_columns(df, 4))


@pytest.fixture
def amounts():
    rng = random.Random(2)
    row_counts = {"hot": 700, "small": 40, "single": 1}
    return {
        account: [rng.randint(-9, 9) for _ in range(n)]
        for account, n in row_counts.items()
    }


@pytest.fixture
def entries(spark, amounts, many_partitions):
    rows = [
        (account, *entry)
        for account, values in amounts.items()
        for entry in enumerate(values)
    ]
    return make_df(spark, rows, "account string, step int, amount bigint").repartition(
        5
    )


def test_running_sums_accumulate_across_partitions(entries, amounts):
    sums_df = with_running_sums(
        entries, {"so_far": col("amount")}, ["step"], ["account"]
    )
    expected = [
        (account, step, running_sum, sum(values))
        for account, values in amounts.items()
        for step, running_sum in enumerate(accumulate(values))
    ]
    assert_same_rows(
        sums_df.select("account", "step", "so_far", "so_far_total"), expected
    )


def test_running_sums_distribute_skewed_key_across_partitions(entries):
    sums_df = with_running_sums(
        entries, {"so_far": col("amount")}, ["step"], ["account"]
    )
    partition_sizes = Counter(
        row[0] for row in sums_df.select(spark_partition_id(), "so_far").collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_running_sums_use_single_partition_for_small_input(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    sums_df = with_running_sums(spark.range(1_000), {"so_far": col("id")}, ["id"])
    assert sums_df.rdd.getNumPartitions() == 1


def test_floored_balance_matches_sequential_recurrence(entries, amounts):
    def compute_balances(values):
        return accumulate(
            values[:-1], lambda balance, amount: max(0, balance + amount), initial=0
        )

    expected = [
        (account, *entry)
        for account, values in amounts.items()
        for entry in enumerate(compute_balances(values))
    ]
    balances_df = with_floored_balance(
        entries, "before", "amount", ["step"], ["account"]
    )
    assert_same_rows(balances_df.drop("amount"), expected)
