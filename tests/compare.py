"""Helpers for comparing results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb

from orderlapse.plans.sql import expand_subqueries
from orderlapse.sources.schemas import SCHEMAS


def run_sql(data_dir, sql):
    """Run SQL in DuckDB, expanding ``{{name}}`` subqueries, and return column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            table_path = Path(data_dir) / f"{table}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(expand_subqueries(sql))
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a rounding tolerance for floats only."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_frames(actual, expected):
    assert actual.dtypes == expected.dtypes, f"{actual.dtypes} != {expected.dtypes}"
    assert_same_rows(actual.collect(), expected.collect())


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), rows)


def _close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    exact_key = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]
