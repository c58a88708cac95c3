"""Helpers for comparing results against their reference SQL and against each other."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from repeatbuyer.queries import definitions
from repeatbuyer.sources.schemas import INPUT_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir, statement):
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    conn = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return conn.execute(statement)


def get_reference_rows(data_dir, query_name):
    return run_sql(data_dir, definitions.sql(query_name)).fetchall()


def get_reference_df(data_dir, query_name):
    """Return the result of a query's reference SQL as a pandas DataFrame."""
    return run_sql(data_dir, definitions.sql(query_name)).df()


def assert_matches_reference(result_df, data_dir, query_name):
    """Assert that the column names, types and rows match those of the named reference SQL query."""
    expected = run_sql(data_dir, definitions.sql(query_name))
    expected_dtypes = [
        (column, SPARK_TYPES[str(duckdb_type)])
        for column, duckdb_type, *_ in expected.description
    ]
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _close(got, wanted), f"{got} instead of {wanted}"


def _sorted_rows(rows):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _close(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return got == wanted
