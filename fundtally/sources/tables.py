"""Locate, read and validate a job's input tables."""

import os
from collections.abc import Mapping
from dataclasses import replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundtally import files
from fundtally.errors import InputError
from fundtally.schemas import LOOKUP_TABLES, REQUEST_LOGS, TABLES, TableSpec
from fundtally.sources.json_files import DOCUMENT_READERS, read_lookup
from fundtally.sources.request_log import read_saved_responses
from fundtally.sources.sheets import READING_ORDER, read_sheet

# Either a folder containing each table by name, or a mapping from table name to path or DataFrame.
Source = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]

SUFFIXES = (".parquet", ".csv", ".json", "")


def read_table(
    spark: SparkSession, source: Source, name: str, *extra_required: str
) -> DataFrame:
    """Read the table ``name``, raising :class:`InputError` if a required column is missing.

    ``extra_required`` lists optional columns that the calling job also requires.
    Undeclared columns are kept.
    """
    location = locate_table(spark, source, name)
    df = (
        location
        if isinstance(location, DataFrame)
        else _read_files(spark, location, name, TABLES[name])
    )
    return conform_to_schema(df.drop(READING_ORDER), name, *extra_required)


def read_passthrough_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table, casting only the required columns and passing the others through unchanged.

    Tables read from CSV also include the :data:`READING_ORDER` column.
    """
    location = locate_table(spark, source, name)
    table = replace(TABLES[name], optional={})
    df = (
        location
        if isinstance(location, DataFrame)
        else _read_files(spark, location, name, table)
    )
    return conform_to_schema(df, name, table=table)


def has_table(spark: SparkSession, source: Source, name: str) -> bool:
    """Return whether ``source`` contains the table ``name``."""
    return _find_table(spark, source, name) is not None


def locate_table(spark: SparkSession, source: Source, name: str) -> str | DataFrame:
    """Return the path or DataFrame for the table ``name``, raising :class:`InputError` if it is missing."""
    location = _find_table(spark, source, name)
    if isinstance(location, DataFrame):
        return location
    if location is None:
        raise InputError(f"The input '{name}' is missing.")
    if not files.exists(spark, os.fspath(location)):
        raise InputError(
            f"The input '{name}' is missing: there is nothing at {location}."
        )
    return os.fspath(location)


def _find_table(
    spark: SparkSession, source: Source, name: str
) -> str | os.PathLike | DataFrame | None:
    return (
        source.get(name)
        if isinstance(source, Mapping)
        else find_in_folder(spark, os.fspath(source), name)
    )


def find_in_folder(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the file or subfolder of ``folder`` that contains the table ``name``, or None."""
    candidates = (f"{folder.rstrip('/')}/{name}{suffix}" for suffix in SUFFIXES)
    return next(
        (candidate for candidate in candidates if files.exists(spark, candidate)), None
    )


def conform_to_schema(
    df: DataFrame, name: str, *extra_required: str, table: TableSpec | None = None
) -> DataFrame:
    """Validate ``df`` against the schema of the table ``name`` and cast non-array columns to their declared types."""
    table = table or TABLES[name]
    actual_types = dict(df.dtypes)
    missing = [
        column
        for column in (*table.required, *extra_required)
        if column not in actual_types
    ]
    if missing:
        missing_labels = ", ".join(
            f"{c} (CSV header '{table.headers[c]}')" if c in table.headers else c
            for c in missing
        )
        raise InputError(
            f"The input '{name}' lacks required columns: {missing_labels}. It has {list(actual_types)}."
        )
    casts = {
        column: col(column).cast(data_type)
        for column, data_type in table.types.items()
        if actual_types.get(column, data_type) != data_type
        and not data_type.startswith("array")
    }
    return df.withColumns(casts) if casts else df


def _read_files(
    spark: SparkSession, location: str, name: str, table: TableSpec
) -> DataFrame:
    if name in REQUEST_LOGS and (responses := read_saved_responses(spark, location)):
        return responses
    file_name = (
        location
        if location.endswith(".parquet")
        else files.find_first_data_file(spark, location)
    )
    if file_name is None:
        raise InputError(
            f"The input '{name}' is missing: there are no files in {location}."
        )
    suffixes = PurePosixPath(file_name.lower()).suffixes
    if ".parquet" in suffixes or not suffixes:
        return spark.read.parquet(files.escape_glob(location))
    if ".csv" in suffixes or ".txt" in suffixes:
        return read_sheet(spark, location, table)
    if ".json" in suffixes and name in LOOKUP_TABLES:
        return read_lookup(spark, location, table)
    if ".json" in suffixes and name in DOCUMENT_READERS:
        return DOCUMENT_READERS[name](spark, location)
    raise InputError(
        f"The input '{name}' cannot be read from {suffixes[-1]} files, as found at {location}."
    )
