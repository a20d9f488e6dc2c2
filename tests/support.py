"""Helpers for building small test tables and comparing results."""

import csv
import io
import math
import threading
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.jobs import load_equivalent_sql
from fundtally.schemas import TABLES
from fundtally.sinks.outputs import EXPORT, OutputFolder, Version

NAN = float("nan")

# Disable automatic broadcast joins and AQE partition coalescing so that small inputs behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_STDOUT_LOCK = threading.Lock()


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def table(spark, name: str, columns: str = "", rows=()) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``.

    ``rows`` supplies values for the space-separated ``columns``; all other columns are null.
    """
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    schema = StructType.fromDDL(TABLES[name].schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_table_rows(data_dir: Path, name: str) -> list[dict]:
    """Read the Parquet table ``name`` from ``data_dir`` as a list of dicts."""
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def plain(value):
    """Normalise ``value`` for comparison across engines: convert rows, lists and structs to tuples and timestamps to UTC."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row, tolerance):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def query_tables(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, job, data_dir: Path) -> None:
    """Assert that ``result_df`` has the same columns and rows as the job's equivalent SQL run on the tables in ``data_dir``."""
    columns, rows = query_tables(data_dir, load_equivalent_sql(job))
    assert result_df.columns == columns
    assert_rows(result_df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``, including operator details."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_latest_version(spark, output_dir) -> Version:
    """Return the latest completed version in ``output_dir``."""
    return OutputFolder(spark, output_dir).latest()


def read_exported_files(output_dir: Path, subfolder: str = "") -> list[str]:
    """Return the contents of each file in the latest export in ``output_dir``, sorted by path."""
    latest_version_dir = max(
        marker.parent for marker in output_dir.glob("v*/_FINISHED")
    )
    return [
        path.read_bytes().decode()
        for path in sorted((latest_version_dir / EXPORT / subfolder).rglob("[!._]*.*"))
    ]


def parse_csv(text: str) -> list[list[str]]:
    """Parse ``text`` with the standard library CSV reader, skipping any leading BOM and empty lines."""
    return [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\N{BOM}"), newline=""))
        if record
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple):
        float_keys = [
            (math.isnan(v), 0.0 if math.isnan(v) else round(v, 6))
            for v in row
            if isinstance(v, float)
        ]
        return [repr(float if isinstance(v, float) else v) for v in row], float_keys

    return sorted(map(plain, rows), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
