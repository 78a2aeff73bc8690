"""Shared test helpers for writing small input tables and comparing results with reference SQL."""

from __future__ import annotations

import inspect
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, rand, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from ringrank.sources.schemas import TABLES

INJECTED_FAILURE_MESSAGE = "stopped on purpose"

# Cutoff timestamp of the test data. The SQL definitions assume the same as-of time.
AS_OF = datetime(2024, 2, 1, 18)
_DATE_ARGS = {
    "as_of": AS_OF,
    "run_times": [AS_OF - timedelta(weeks=weeks_ago) for weeks_ago in range(4)],
    "holdout_from": datetime(2023, 11, 1),
}


def bind_test_dates(job: Callable) -> Callable:
    """Return ``job`` with any date parameters it accepts bound to match the test data."""
    parameters = inspect.signature(job).parameters
    return partial(
        job, **{name: value for name, value in _DATE_ARGS.items() if name in parameters}
    )


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_arrow_table(role: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the schema for ``role``, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLES[role].schema))
    )


def write_tables(
    folder: Path, tables: Mapping[str, list[dict]], without: Sequence[str] = ()
) -> str:
    """Write input tables as Parquet, except those in ``without``. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for role in TABLES.keys() - without:
        path = folder / f"{TABLES[role].name}.parquet"
        pq.write_table(create_arrow_table(role, tables.get(role, [])), path)
    return str(folder)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES.values():
            connection.read_parquet(f"{input_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and float summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _schema_fields(actual) == _schema_fields(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            column_values = zip(
                actual.column_names, actual_row, expected_row, strict=True
            )
            mismatches = {
                name: (a, b) for name, a, b in column_values if not _is_close(a, b)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a small DataFrame as ``{key: value}``, or ``{key: tuple}`` for multiple columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is repeated"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def run_concurrently(func: Callable, items: Iterable) -> dict[object, Future]:
    """Return a completed ``func`` future per item. Uses threads because small jobs mostly wait."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {item: pool.submit(func, item) for item in items}


def stop(*_arguments, **_options) -> None:
    """Raise an injected failure. Use as a stub for the step at which a job should fail."""
    raise RuntimeError(INJECTED_FAILURE_MESSAGE)


def with_injected_failure(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` with ``column`` set to raise ``INJECTED_FAILURE_MESSAGE`` when evaluated."""
    failing_expr = when(
        rand() >= 0, raise_error(lit(INJECTED_FAILURE_MESSAGE))
    ).otherwise(col(column))
    return df.repartition(2).withColumn(column, failing_expr)


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    """Return the contents of every file under ``folder``, keyed by path."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _schema_fields(table: pa.Table) -> list[str]:
    fields = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return [field.simpleString() for field in fields]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(values.to_pylist() for values in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_column_indices]
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
