"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from playcurve.plans import sql
from playcurve.schemas import (
    CSV_RECORDS,
    GAME_LIST,
    PROCESSED_IDS,
    RAW_PAYLOADS,
    STAGING_TABLES,
    Table,
)
from playcurve.sources.files import Folder

INPUT_TABLES = (RAW_PAYLOADS, GAME_LIST, PROCESSED_IDS, CSV_RECORDS, *STAGING_TABLES)
FETCHED_AT = datetime(2025, 5, 20, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table, defaulting sequence (row order), run month, fetch time and status."""
    defaults = {"run_month": "2025-05", "fetched_at": FETCHED_AT, "http_status": 200}
    rows_with_defaults = [
        {
            **defaults,
            **dict.fromkeys(("load_seq", "fetch_seq", "record_seq"), seq),
            **row,
        }
        for seq, row in enumerate(rows, 1)
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(rows_with_defaults, schema)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping] | None) -> str:
    """Write the input tables, newest row first. Omitted tables are empty; None skips a table."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        if (rows := rows_by_table.pop(table.name, [])) is not None:
            data = arrow_table(table, rows)
            reversed_indices = pa.array(reversed(range(len(data))), pa.int64())
            pq.write_table(
                data.take(reversed_indices), data_dir / f"{table.name}.parquet"
            )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows))


def frame(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def _to_arrow_columns(data: DataFrame | pa.Table) -> list[pa.ChunkedArray]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table
    ]


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return list(zip(*(column.to_pylist() for column in _to_arrow_columns(data))))


def evaluate_column(
    spark: SparkSession, column: Column, values: Iterable, sql_type: str = "string"
) -> dict:
    """Evaluate a column expression over ``x`` and map each input value to its result."""
    return dict(
        collect_tuples(
            frame(spark, f"x {sql_type}", zip(values)).select("x", column.alias("y"))
        )
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def read_csv_rows(folders: Iterable[str], expected_header: str) -> list[list[str]]:
    """Read each folder's CSV files in name order with Python's csv module, checking headers."""
    rows = []
    for path in (
        path for folder in folders for path in sorted(local_path(folder).glob("*.csv"))
    ):
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert ",".join(header) == expected_header
        rows += records
    return rows


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert rows are equal as multisets, tolerating floating-point error from summation order."""
    expected = (
        collect_tuples(expected) if isinstance(expected, DataFrame) else list(expected)
    )
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if len(actual_row) != len(expected_row) or not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def run_duckdb_statement(name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(conn.sql(sql.build_statement(name)))


def assert_matches_sql(actual: DataFrame, name: str, data_dir: str | Path) -> None:
    expected = run_duckdb_statement(name, data_dir)
    types = [
        from_arrow_type(column.type).simpleString()
        for column in _to_arrow_columns(expected)
    ]
    assert actual.dtypes == list(zip(expected.column_names, types))
    assert_same_rows(actual, collect_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stop_at_commit(
    version: int, store: str = "", published: bool = False
) -> Iterator[None]:
    """Inject and expect a failure just before or just after a store commits the given version."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(store) and int(Path(name).stem) == version
        if published or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    expect_failure = pytest.raises(Exception, match="stopped by the test")
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(Folder, "create_text", failing_create_text)
        yield


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capturing_init)
        yield plans
