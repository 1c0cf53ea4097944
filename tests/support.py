"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordflow import settings
from recordflow.schemas import TABLE_SCHEMAS
from recordflow.sources.tables import read_folder_stream
from recordflow.sources.workspace import stage

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
NOT_JSON = object()

# Settings that force small inputs through the code paths used for very large tables.
LARGE_SCALE_CONFIG = {
    settings.ROWS_PER_SPAN.name: "4",
    settings.BROADCAST_BYTES.name: "-1",
    settings.HOT_KEY_SALTS.name: "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or table name; omitted columns are null."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame. See :func:`arrow_table` for the ``schema`` and ``rows`` formats."""
    return spark.createDataFrame(
        arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns or table.column_names)
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def capture_staged_plans(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[str]:
    """Return a list that accumulates the physical plan of each DataFrame ``module`` stages."""
    plans: list[str] = []

    def capture_and_stage(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(module, "stage", capture_and_stage)
    return plans


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using float values only to break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        float_key = [
            (math.isnan(x), 0 if math.isnan(x) else x)
            for x in row
            if isinstance(x, float)
        ]
        return exact_key, float_key

    return sorted(rows, key=sort_key)


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def strict_loads(payload: bytes | str | None) -> object:
    """Parse strict JSON with the standard library parser; return ``NOT_JSON`` if invalid."""

    def reject(text: str) -> None:
        raise ValueError(text)

    def require_unique_keys(pairs: list[tuple]) -> dict:
        return (
            dict(pairs) if len(dict(pairs)) == len(pairs) else reject("repeated member")
        )

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        return json.loads(
            text, parse_constant=reject, object_pairs_hook=require_unique_keys
        )
    except (TypeError, ValueError):
        return NOT_JSON


def group_rows(rows: Iterable[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    """Group rows by ``key_columns``, preserving input order."""
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


class Inbox:
    """A landing directory that tests use as a streaming file source."""

    def __init__(self, spark: SparkSession, folder: Path, table: str) -> None:
        folder.mkdir(parents=True)
        self._spark = spark
        self.folder = folder
        self._table = table
        self._files = 0

    def land(self, rows: Iterable[Mapping | tuple]) -> None:
        """Write one file with an increasing mtime, since streams read files in mtime order."""
        self._files += 1
        file = self.folder / f"{self._files}.parquet"
        pq.write_table(arrow_table(self._table, rows), file)
        os.utime(file, (START.timestamp() + self._files,) * 2)

    def stream(self, files_per_batch: int | None = 1) -> DataFrame:
        return read_folder_stream(
            self._spark, str(self.folder), TABLE_SCHEMAS[self._table], files_per_batch
        )


def list_data_files(folder: Path) -> set[str]:
    """Return the relative paths of the data files visible to readers of ``folder``."""
    paths = (file.relative_to(folder) for file in folder.rglob("part-*"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith("_") for part in path.parts)
    }


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, work: Callable[..., object]
) -> Iterator[dict]:
    """Run ``work`` concurrently for a module's selected test cases, as small jobs mostly wait.

    ``work`` is called with each case's parameters. Yields the futures, keyed by test name.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case.name: pool.submit(work, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def session_with(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for name, value in overrides.items():
        session.conf.set(name, value)
    return session
