"""Compare results ignoring row order. Floats are compared with a tolerance; other values must match exactly."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payerlake.expected_sql import load_expected_sql
from payerlake.runtime import create_literal_df
from payerlake.sources.datasets import DATASETS

EXPECTED_SQL = load_expected_sql()

Rows = DataFrame | pa.Table | Iterable[Mapping]


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    return create_literal_df(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def records(rows: Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        (tuple(row.values()) for row in records(rows)),
        key=lambda row: [(v is not None, v) for v in row],
    )


@cache
def _database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return _database(data_dir).sql(sql).to_arrow_table()


def expected_table(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, EXPECTED_SQL[name])


def load_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, f"SELECT * FROM {name}").to_pylist()


def _sort_rows(
    rows: list[dict], columns: list[str], float_columns: set[str]
) -> list[dict]:
    def sort_key(row: dict) -> list:
        values = [row[name] for name in sorted(columns, key=float_columns.__contains__)]
        return [
            (
                value is not None,
                value.timestamp() if isinstance(value, datetime) else value,
            )
            for value in values
        ]

    return sorted(rows, key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []
    float_columns = {
        name for row in expected for name in columns if isinstance(row[name], float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns, float_columns),
        _sort_rows(expected, columns, float_columns),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys() and all(
            _values_equal(actual_row[name], expected_row[name]) for name in columns
        ), f"{actual_row} != {expected_row}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, order and types match, then compare rows with `assert_same_rows`."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    actual_table = actual.toArrow()
    assert get_column_types(actual_table) == get_column_types(
        expected
    ), f"{get_column_types(actual_table)} != {get_column_types(expected)}"
    assert_same_rows(actual_table, expected)
