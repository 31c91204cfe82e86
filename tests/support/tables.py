"""Helpers for reading, writing and comparing test tables as lists of dicts."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railspark.queries.inputs import AS_OF
from railspark.sources.schemas import SCHEMAS

Rows = list[dict]


def at(minutes: float) -> datetime:
    """Return the snapshot timestamp offset by `minutes`."""
    return AS_OF + timedelta(minutes=minutes)


def add_minutes(time: datetime | None, minutes: int | None) -> datetime | None:
    return (
        None if time is None or minutes is None else time + timedelta(minutes=minutes)
    )


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write all twelve tables as Parquet. Tuples fill leading columns; omitted values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=2_000)
    return str(folder)


def load(folder: str, table: str) -> Rows:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def count_rows_written(root: Path) -> int:
    """Count the rows in all Spark part files under `root`, recursively."""
    return sum(pq.read_metadata(file).num_rows for file in root.rglob("part-*.parquet"))


def index_by(rows: Rows, key: str) -> dict:
    """Index rows by `key`, keeping the last row for duplicate keys."""
    return {row[key]: row for row in rows}


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def only(rows: Rows, *columns: str) -> Rows:
    return [{column: row.get(column) for column in columns} for row in rows]


def assert_same_rows(actual: DataFrame | Rows, expected: Rows) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def sort_rows(rows: Rows) -> Rows:
        return sorted(
            rows,
            key=lambda row: [
                str(row[c]) for c in sorted(row) if not isinstance(row[c], float)
            ],
        )

    def with_approx_floats(row: dict) -> dict:
        return {
            column: (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for column, value in row.items()
        }

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == with_approx_floats(
            expected_row
        ), f"{actual_row} instead of {expected_row}"
