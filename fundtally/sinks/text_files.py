"""Write one text file per partition key, with a caller-specified file name.

Spark generates its own output file names, and renaming thousands of files would bottleneck on the
driver. Tasks therefore write the files directly whenever they can access the folder through Arrow.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    url_encode,
)

from fundtally import files
from fundtally.errors import JobError
from fundtally.session import get_shuffle_partitions

STARTED_MARKER = "_BEGUN"
# Spark's partition folder value for a null key.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_text_files(
    chunks: DataFrame, path: str, keys: Sequence[str], name: str
) -> None:
    """Write a file ``name`` for each value of ``keys``, in ``key=value`` folders under ``path``, which must not exist.

    Each file is the concatenated ``text`` of its rows, followed by a line feed. A partition may hold
    at most one chunk per file, and ``task`` must increase with the partition ID. Files are streamed,
    so they can be of any size.
    """
    spark = chunks.sparkSession
    if files.exists(spark, path):
        raise JobError(f"There is something at {path} already.")
    files.touch(spark, f"{path}/{STARTED_MARKER}")
    if keys and _is_visible_to_executors(
        spark, files.to_arrow_uri(spark, f"{path}/{STARTED_MARKER}")
    ):
        _write_from_tasks(chunks, files.to_arrow_uri(spark, path), keys, name)
    else:
        _write_and_concat_parts(chunks, path, keys, name)


def repartition_by_file(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate each file's rows, using all shuffle partitions: small files are slow to open regardless of size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _is_visible_to_executors(spark: SparkSession, uri: str) -> bool:
    def check_file_exists(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            file_system, path = FileSystem.from_uri(uri)
            is_visible = file_system.get_file_info(path).is_file
        except (OSError, pa.ArrowException):
            is_visible = False
        yield pa.record_batch({"seen": [is_visible]})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(check_file_exists, "seen boolean")
        .collect()[0]
        .seen
    )


def _write_from_tasks(
    chunks: DataFrame, uri: str, keys: Sequence[str], name: str
) -> None:
    """Write via hidden temp files that are then renamed, so a failed or duplicate task leaves no partial output."""

    # This closure references nothing from the package, so executors do not need it installed.
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["folder"].to_pylist(), batch["text"])
        )
        for folder, folder_rows in groupby(rows, key=lambda row: row[0]):
            temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
            file_system.create_dir(f"{root}/{folder}")
            with file_system.open_output_stream(temp_path) as stream:
                for _, text in folder_rows:
                    stream.write(text.as_buffer())
                stream.write(b"\n")
            file_system.move(temp_path, f"{root}/{folder}/{name}")
        return iter(())

    sorted_chunks = repartition_by_file(chunks, *keys).sortWithinPartitions(
        *keys, "task"
    )
    output_df = sorted_chunks.select(
        concat_ws("/", *map(_partition_folder_name, keys)).alias("folder"), "text"
    )
    output_df.mapInArrow(write_partition, "folder string").collect()


def _partition_folder_name(key: str) -> Column:
    escaped = replace(url_encode(col(key).cast("string")), lit("+"), lit("%20"))
    return concat(lit(f"{key}="), coalesce(escaped, lit(NULL_PARTITION)))


def _write_and_concat_parts(
    chunks: DataFrame, path: str, keys: Sequence[str], name: str
) -> None:
    """Write part files and concatenate them. Used for a single file and for file systems only the JVM can access."""
    spark = chunks.sparkSession
    chunks.select(*keys, "text").write.mode("append").partitionBy(*keys).text(
        path, compression="none"
    )
    parts = sorted(
        files.glob_descending(spark, path, "*/" * len(keys) + "part-*"),
        key=_parse_part_path,
    )
    for _, folder_parts in groupby(parts, key=lambda part: _parse_part_path(part)[0]):
        files.concat_part_files(spark, list(folder_parts), name)


def _parse_part_path(part: str) -> tuple[str, int]:
    folder, _, name = part.rpartition("/")
    return folder, int(name.split("-")[1])
