"""File utilities built on the session's Hadoop FileSystem."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)


def glob_descending(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return paths under ``folder`` matching ``pattern`` in descending name order, fetched lazily from the JVM."""
    fs, path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return (
        status.getPath().toString() for status in reversed(fs.globStatus(path) or [])
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a fully qualified, Arrow-compatible URI for tasks that open it from Python."""
    fs, path = _resolve(spark, location)
    return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first file found at or under ``location``, skipping hidden and marker files."""
    fs, path = _resolve(spark, location)
    listing = fs.listFiles(path, True)
    while listing.hasNext():
        name = listing.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return name
    return None


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    fs.create(path, False).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a small new file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, location: str, name: str) -> None:
    """Rename a file within its directory."""
    fs, path = _resolve(spark, location)
    if not fs.rename(
        path, spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), name)
    ):
        raise OSError(f"Could not rename {location} to {name}.")


def concat_part_files(spark: SparkSession, parts: Sequence[str], name: str) -> None:
    """Merge part files just written by this run into a single file ``name``, dropping the newlines between them.

    Parts are streamed, so the output can be any size, and are deleted once copied. A single part is just renamed.
    """
    if len(parts) == 1:
        rename(spark, parts[0], name)
        return
    fs, target = _resolve(spark, f"{parts[0].rpartition('/')[0]}/{name}")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    copy = spark._jvm.org.apache.commons.io.IOUtils.copyLarge
    with closing(fs.create(target, False)) as output_stream:
        for part in parts:
            path = hadoop_path(part)
            with closing(fs.open(path)) as input_stream:
                copy(
                    input_stream,
                    output_stream,
                    0,
                    fs.getFileStatus(path).getLen() - (part != parts[-1]),
                )
            fs.delete(path, False)


def delete_scratch_dir(spark: SparkSession, scratch: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, path = _resolve(spark, scratch)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def delete_on_exit(spark: SparkSession, scratch: str) -> None:
    """Mark a scratch directory just created by this run for deletion when the application exits."""
    fs, path = _resolve(spark, scratch)
    fs.deleteOnExit(path)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
