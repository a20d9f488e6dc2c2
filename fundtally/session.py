"""Spark session setup, and helpers for storing intermediate results in a shared folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundtally import files
from fundtally.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Store streaming state on disk instead of on the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("fundtally").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = _get_local_temp_folder()
    return folder.rstrip("/")


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="fundtally-")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table in the shared folder that is deleted when Spark exits.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives the optimizer
    accurate size statistics; checkpoints propagate estimates, whose errors compound in iterative joins.
    Upstream shuffle files are no longer needed and are cleaned up immediately.
    """
    spark = rows.sparkSession
    scratch_path = make_unique_path(spark, "scratch")
    with overridden(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(scratch_path)
    files.delete_on_exit(spark, scratch_path)
    table = spark.read.schema(rows.schema).parquet(files.escape_glob(scratch_path))
    _scratch_folders[table] = scratch_path
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        files.delete_scratch_dir(table.sparkSession, _scratch_folders.pop(table))


def replace_materialized(old_table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then release ``old_table``, the scratch table from the previous iteration."""
    new_table = materialize(rows)
    release(old_table)
    return new_table


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    # Skip settings that already have the target value: another thread may have set them and will restore them.
    previous_values = {
        name: current
        for name, value in settings.items()
        if (current := spark.conf.get(name, None)) != value
    }
    for name in previous_values:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for parallelizing steps whose cost is not reflected in their data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several outputs, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(*actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, so that small jobs do not underutilize the cluster."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()
