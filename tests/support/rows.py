"""Tables as lists of plain Python rows: amounts are ``int``, timestamps are Unix seconds, and dates are epoch days."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidebook.sources.schemas import (
    AMOUNT_TYPE,
    BACKUP_FACTS,
    DUMP_TABLES,
    FEE_TYPE,
    LOGS_TYPE,
    TABLES,
)

INPUT_TABLES = ("blocks", "pool_keys", *BACKUP_FACTS, "stream_messages", *DUMP_TABLES)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_LOG_TYPE = pa.struct(
    {
        "address": pa.string(),
        "topics": pa.list_(pa.string()),
        "data": pa.string(),
        "transaction_index": pa.int32(),
        "log_index": pa.int32(),
        "transaction_hash": pa.string(),
    }
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    AMOUNT_TYPE: pa.decimal128(38, 0),
    FEE_TYPE: pa.decimal128(20, 0),
    LOGS_TYPE: pa.list_(_LOG_TYPE),
}


class Row(dict):
    """A dict-backed row with attribute access to its columns."""

    def __getattr__(self, name: str):
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None

    def only(self, *names: str, **extra) -> Row:
        return Row({name: self.get(name) for name in names}, **extra)


RowTables = dict[str, list[Row]]


def _normalize_value(value):
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, datetime):
        seconds = Fraction((value - _EPOCH) // timedelta(microseconds=1), 10**6)
        return int(seconds) if seconds.denominator == 1 else seconds
    if isinstance(value, date):
        return (value - _EPOCH.date()).days
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, dict):
        return Row({name: _normalize_value(item) for name, item in value.items()})
    return value


def collect_rows(table: DataFrame | pa.Table) -> list[Row]:
    return _normalize_value(
        (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    )


def to_arrow(name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema, filling missing columns with nulls."""
    rows, columns = list(rows), {}
    for column, data_type in (TABLES | DUMP_TABLES)[name].columns.items():
        values = [row.get(column) for row in rows]
        if data_type == "timestamp":
            values = [None if value is None else int(value * 10**6) for value in values]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_input_dfs(
    spark: SparkSession, **tables: Iterable[dict]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each input table. Omitted tables are empty."""
    return {
        name: spark.createDataFrame(to_arrow(name, tables.get(name, [])))
        for name in {*INPUT_TABLES, *tables}
    }


def read_tables(directory: Path) -> RowTables:
    return {
        name: collect_rows(pq.read_table(directory / f"{name}.parquet"))
        for name in INPUT_TABLES
    }


def write_tables(directory: Path, tables: RowTables) -> Path:
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return directory


def run_sql(sql: str, tables: RowTables) -> list[Row]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            if name in sql:
                connection.from_arrow(to_arrow(name, tables.get(name, []))).create(name)
        return collect_rows(pa.table(connection.sql(sql)))


def group(
    rows: Iterable[Row], *keys: str | Callable[[Row], object]
) -> dict[object, list[Row]]:
    """Group rows by key, preserving input order. Composite keys are tuples."""
    groups = defaultdict(list)
    for row in rows:
        key_values = tuple(key(row) if callable(key) else row[key] for key in keys)
        groups[key_values if len(key_values) > 1 else key_values[0]].append(row)
    return groups


def assert_rows_equal(
    actual: DataFrame | list[Row],
    expected: DataFrame | list[Row],
    absolute: float = 0.0,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Floats must match to nine significant digits or within ``absolute``. All other values must match exactly.
    """

    def sort_rows(rows: DataFrame | list[Row]) -> list[Row]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [
                str(row[name])
                for name in sorted(row)
                if not isinstance(row[name], float)
            ],
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=absolute)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert set(actual_row) == set(
            expected_row
        ), f"columns {sorted(actual_row)} instead of {sorted(expected_row)}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected) {differences} in {expected_row}"
