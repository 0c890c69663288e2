"""Helpers to compare Spark results with each other or with DuckDB on the same Parquet files."""

import io
import math
from collections import Counter
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa

from curbline.dataset import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other


def _rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that two Spark DataFrames match, using ``assert_same_table``."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def bag(rows, *columns: str) -> Counter:
    """Collect the given columns of a DataFrame (all by default) as a multiset of tuples."""
    return Counter(map(tuple, rows.select(*columns or ["*"]).collect()))


def physical_plan(rows, mode: str = "simple") -> str:
    """Return a DataFrame's ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode=mode)
    return output.getvalue()
