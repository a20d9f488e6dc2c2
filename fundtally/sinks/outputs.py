"""Append-only, versioned output folders.

Each run, wave or micro-batch writes plain Parquet and CSV into a new numbered subfolder and commits
it with a marker file. Readers see only committed versions, so an interrupted job leaves either the
old state or the new one. Nothing is overwritten or deleted, which also suits object stores.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundtally import files
from fundtally.errors import raise_if_not_empty
from fundtally.operators.batches import split_by_hash
from fundtally.operators.joins import lookup_join
from fundtally.session import make_unique_path

# A job's output location. None selects a new folder under spark.checkpoint.dir.
Output = str | os.PathLike | None

VERSION_DIGITS = 9
FINISHED_MARKER = "_FINISHED"

# Standard names for a job's main table, its human-readable export and its quarantined input.
RESULT = "result"
EXPORT = "export"
QUARANTINE = "quarantine"


@dataclass(frozen=True)
class Version:
    """A numbered subfolder holding named tables and exports that are committed together."""

    spark: SparkSession
    parent: str
    number: int

    def path(self, name: str) -> str:
        """Return the path of the table, export or marker ``name``."""
        return f"{self.parent}/v{self.number:0{VERSION_DIGITS}d}/{name}"

    def mark(self, name: str) -> None:
        """Create the empty marker file ``name``."""
        files.touch(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this version."""
        return files.exists(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and return the written copy."""
        df.write.parquet(self.path(name))
        return self.read(name, df.schema)

    def list_problems(self, name: str, problems_df: DataFrame, strict: bool) -> None:
        """Write ``problems_df`` as the table ``name``. In ``strict`` mode, raise instead if it has any rows."""
        if strict:
            raise_if_not_empty(problems_df, name.replace("_", " "))
        self.write(name, problems_df)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the Parquet table ``name``. Passing ``schema`` skips schema inference."""
        return read_versions(self.spark, [self], name, schema)


class OutputFolder:
    """The versions that one job has written to one location. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: Output):
        self.spark = spark
        self.path = (
            make_unique_path(spark, "output")
            if location is None
            else os.fspath(location).rstrip("/")
        )
        self._written = range(0)

    def subfolder(self, name: str) -> "OutputFolder":
        """Return a nested output folder that is versioned independently."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def versions(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first. Markers are checked lazily, so a long history is cheap."""
        return (version for version in self._begun() if version.has(FINISHED_MARKER))

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def read_appended(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table ``name`` across all committed versions. ``schema`` is required if there are none."""
        return read_versions(self.spark, self.versions(), name, schema)

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """Start a new version and commit it only if the block exits without an error."""
        version = Version(
            self.spark,
            self.path,
            next((existing.number for existing in self._begun()), 0) + 1,
        )
        yield version
        version.mark(FINISHED_MARKER)
        first_number = (
            self._written.start
            if self._written.stop == version.number
            else version.number
        )
        self._written = range(first_number, version.number + 1)

    def _begun(self) -> Iterator[Version]:
        """Yield all versions, committed or not, newest first.

        A writer caches its own version numbers, so a stream does not list the folder for every batch.
        """
        cache_is_stale = self._written and Version(
            self.spark, self.path, self._written.stop
        ).has("")
        cached_numbers = range(0) if cache_is_stale else self._written
        yield from (
            Version(self.spark, self.path, number)
            for number in reversed(cached_numbers)
        )
        folders = files.glob_descending(
            self.spark, self.path, "v" + "[0-9]" * VERSION_DIGITS
        )
        numbers = (int(folder[-VERSION_DIGITS:]) for folder in folders)
        yield from (
            Version(self.spark, self.path, number)
            for number in numbers
            if number not in cached_numbers
        )


def publish_table(df: DataFrame, output: Output) -> DataFrame:
    """Write ``df`` as the result of a new version, superseding earlier ones, and return the written copy."""
    with OutputFolder(df.sparkSession, output).new_version() as version:
        return version.write(RESULT, df)


def process_once(
    df: DataFrame,
    key: str,
    folder: OutputFolder,
    process: Callable[[Version, DataFrame], None],
    num_batches: int = 1,
) -> None:
    """Call ``process`` on the rows whose ``key`` has not been processed by a committed version.

    Each version commits its keys together with the output of ``process``, so each key takes effect
    exactly once across interruptions and reruns. A large backlog can be split into ``num_batches``
    batches, so that an interruption loses only the batch in progress.
    """
    pending_df = (
        lookup_join(df, folder.read_appended("processed"), key, "left_anti")
        if folder.latest()
        else df
    )
    for batch_df in split_by_hash(pending_df, key, num_batches):
        with folder.new_version() as version:
            process(version, batch_df)
            version.write("processed", batch_df.select(key).distinct())


def read_versions(
    spark: SparkSession,
    versions: Iterable[Version],
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the table ``name`` from all the given ``versions`` in a single scan."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(
        *(files.escape_glob(version.path(name)) for version in versions)
    )
