"""Helpers for order-independent comparison of query results."""

from collections import Counter
from pathlib import Path

import duckdb
import pytest

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query on the Parquet files in ``data_dir`` and return its dtypes and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(query)
        type_names = (str(dtype).lower() for dtype in result.types)
        dtypes = [
            (n, _SPARK_TYPES.get(t, t))
            for n, t in zip(result.columns, type_names, strict=True)
        ]
        return dtypes, result.fetchall()


def collect_row_counts(df):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(map(tuple, df.collect()))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floating-point values."""
    actual, expected = list(map(tuple, actual)), list(map(tuple, expected))
    if not any(isinstance(value, float) for row in expected for value in row):
        assert Counter(actual) == Counter(expected)
        return

    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row == tuple(map(_tolerant, expected_row))


def _tolerant(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb_query(data_dir, query)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def assert_unique_ids(df, *group_cols):
    """Assert that ``id`` is non-null and unique, within each group if ``group_cols`` are given."""
    ids = df.select("id", *group_cols).collect()
    assert all(row.id is not None for row in ids)
    assert len(set(ids)) == len(ids)


def parametrize_sql_cases(queries_by_job):
    """Parametrize a test over jobs and their reference SQL queries."""
    job_names = [job.__name__ for job in queries_by_job]
    return pytest.mark.parametrize(
        ("job", "statement"), list(queries_by_job.items()), ids=job_names
    )
