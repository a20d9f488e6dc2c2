"""Read a table as a stream and apply each micro-batch to an output folder exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundtally import files
from fundtally.schemas import TABLES
from fundtally.sinks.outputs import OutputFolder, Version
from fundtally.sources.tables import Source, conform_to_schema, locate_table


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger. With an ``interval`` such as ``"1 minute"``, the job runs until stopped."""

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession,
    source: Source,
    name: str,
    trigger_config: Pace,
    *extra_required: str,
) -> DataFrame:
    """Read the table ``name`` as a stream with its declared schema. ``source`` may also supply a streaming DataFrame."""
    location = locate_table(spark, source, name)
    if isinstance(location, DataFrame):
        return conform_to_schema(location, name, *extra_required)
    if files.find_first_data_file(spark, location):
        # Validate the existing files first, because an explicit schema reads missing columns as nulls.
        conform_to_schema(
            spark.read.parquet(files.escape_glob(location)), name, *extra_required
        )
    reader = spark.readStream.schema(TABLES[name].schema).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # The file source requires a folder or a glob. The braces form a glob that also matches a single file.
    parent, separator, basename = (
        files.escape_glob(location).rstrip("/").rpartition("/")
    )
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def run_batches(
    stream: DataFrame,
    folder: OutputFolder,
    apply_batch: Callable[[Version, DataFrame], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Run the stream, calling ``apply_batch`` to write each micro-batch to a new version of ``folder``.

    Spark may replay the last batch after a restart. Each version records its batch id, so replays are
    idempotent: a committed batch is skipped, and an uncommitted one has left no visible output.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        marker = f"_BATCH_{batch_id}"
        latest_version = folder.latest()
        if latest_version and latest_version.has(marker):
            # Stateful operators must still process the whole batch to commit their state.
            batch.write.format("noop").mode("append").save()
            return
        with folder.new_version() as version:
            apply_batch(version, batch)
            version.mark(marker)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", f"{folder.path}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
