"""Test helpers for building small tables and comparing results."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from pestlake.schemas import BRONZE_FILES, INSPECTIONS, Columns, ddl
from pestlake.sources.datasets import TABLES, table_path

PASSED = "Passed"
FAILED = "Failed for Rat Act"
BAITED = "Bait applied"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def arrow_table(columns: Columns, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def table(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from `rows`, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(columns, rows), ddl(columns))


def inspections(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Create a silver inspections DataFrame from `rows`, generating any missing IDs."""
    rows_with_ids = [
        {"id": i + 1, "socrata_id": f"r{i:05d}", **row} for i, row in enumerate(rows)
    ]
    return table(spark, INSPECTIONS, rows_with_ids)


def served(record_id: Any, version: int | None = 1, **fields: Any) -> dict[str, Any]:
    """Build a record in the source format, last updated at `day(version)`."""
    updated_at = None if version is None else day(version).isoformat()
    return {
        ":id": record_id,
        ":created_at": day(0).isoformat(),
        ":updated_at": updated_at,
        **fields,
    }


def make_batch_files(
    spark: SparkSession, bodies: Mapping[str, str | list[Any]]
) -> DataFrame:
    """Create a DataFrame of bronze files, serializing list bodies as JSON."""
    rows = [
        {
            "source_file": name,
            "batch_day": day(0).date(),
            "landed_at": day(index),
            "body": body if isinstance(body, str) else json.dumps(body),
        }
        for index, (name, body) in enumerate(bodies.items())
    ]
    return table(spark, BRONZE_FILES, rows)


def write_batch_file(
    directory: str, name: str, elements: list[Any], at: float = 0
) -> None:
    """Write a JSON array file and set its modification time to `day(at)`."""
    path = Path(directory, name)
    mtime = day(at).replace(tzinfo=UTC).timestamp()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(elements))
    os.utime(path, (mtime, mtime))


def read_file_tree(root: Path) -> dict[str, str]:
    """Return the contents of every file under `root`, keyed by relative path."""
    paths = sorted(path for path in root.rglob("*") if path.is_file())
    return {
        path.relative_to(root).as_posix(): path.read_text("utf-8") for path in paths
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple[Any, ...]]]:
    """Run SQL in DuckDB against the tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLES:
            location = Path(table_path(data_dir, name))
            files = location / "*.parquet" if location.is_dir() else location
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _sort_key(row: Sequence[Any]) -> list[tuple[Any, ...]]:
    def get_value_key(value: Any) -> tuple[Any, ...]:
        if value is None or value != value:
            return (0 if value is None else 1,)
        return (2, round(value, 9) if isinstance(value, float) else value)

    return [get_value_key(value) for value in row]


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-11, abs=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)
