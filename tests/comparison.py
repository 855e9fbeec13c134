"""Helpers to compare Spark results with expected rows or a DuckDB query, ignoring row order."""

import math
from pathlib import Path

import duckdb

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TINYINT": "tinyint",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir):
    """Return an in-process DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same column names, column types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df, expected):
    actual = _sort_rows(df.collect())
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_rows(rows):
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, (int, float)):
        # Scale by pi to move short decimals off rounding boundaries, where floating-point error would reorder rows.
        return (1, round(value * math.pi, 9))
    return (0,) if value is None else (1, value)


def _values_equal(got, wanted):
    if isinstance(got, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
