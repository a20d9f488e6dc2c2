"""Helpers for running NumPy and Arrow code inside Spark tasks on size-limited batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally import files
from fundtally.llm.memory import release_worker_memory
from fundtally.session import get_shared_folder

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Small enough that a slice's per-character arrays fit in the CPU cache.
SLICE_BYTES = 256 << 10
MAX_KEYS_BEFORE_FLUSH = 1 << 20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = (
            f"{get_shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        files.delete_on_exit(spark, zip_path)
        spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into slices of about ``SLICE_BYTES`` of ``text``, replacing invalid UTF-8."""
    release_worker_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
        )
        batch = batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            _ensure_valid_utf8(batch["text"]),
        )
        for start, length in zip(
            slice_starts, np.diff(slice_starts, append=len(batch))
        ):
            yield batch.slice(start, length)


def _ensure_valid_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.large_binary()).to_pylist()
            ],
            texts.type,
        )
    return texts


def map_texts(
    df: DataFrame, transform_fn: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Map each slice of ``df`` to any number of rows matching ``schema``. The ``text`` column must be non-null."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pydict(transform_fn(batch), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def count_by_key(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Return the total ``amount`` for each 64-bit ``key`` that ``count_fn`` emits over ``df``.

    Each task pre-aggregates its counts and flushes them when its buffer grows too large.
    """
    prepare_workers(df.sparkSession)

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("key", use_threads=False)
            .aggregate([("amount", "sum")])
        )
        return pa.table({"key": totals["key"], "amount": totals["amount_sum"]})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            buffer += [
                pa.table({"key": keys.view(np.int64), "amount": amounts})
                for keys, amounts in count_fn(batch)
            ]
            if sum(map(len, buffer[1:])) > MAX_KEYS_BEFORE_FLUSH // 2:
                buffer = [sum_by_key(buffer)]
                if len(buffer[0]) > MAX_KEYS_BEFORE_FLUSH:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from sum_by_key(buffer).to_batches()

    partial_counts = df.mapInArrow(count_partition, "key long, amount long")
    return partial_counts.groupBy("key").agg(F.sum("amount").alias("amount"))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array whose row i is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array. Inverse of :func:`to_binary_array`."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
