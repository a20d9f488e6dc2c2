"""Human-readable exports: transposed spreadsheets, plain CSV tables and ``label: value`` lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from fundtally import files
from fundtally.functions.csv_text import quote, split_fields, split_records, unquote
from fundtally.session import get_shuffle_partitions
from fundtally.sinks.text_files import write_text_files

SHEET_FILE = "report.csv"


def write_sheets(
    report: DataFrame,
    path: str,
    labels: Mapping[str, str],
    order: str = "challenge",
    per: DataFrame | None = None,
) -> None:
    """Write a report of any width as one ``report.csv``, with a line per metric and a column per challenge.

    ``labels`` maps the exported columns to their row labels, and ``order`` sorts the challenges. The
    first header cell is empty, as are cells for nulls. An empty report contains only the labels.
    ``per`` holds partition keys that are also columns of the report; each key gets a file in its own folder.

    The cells are range-partitioned in row-major order, each task renders its cells as a text chunk,
    and the chunks of each file are then concatenated.
    """
    spark = report.sparkSession
    keys = per.columns if per else []
    cell_texts = array(quote(col("challenge")), *_format_metrics(report, list(labels)))
    cells = report.select(
        *keys,
        struct(order).alias("place"),
        posexplode(cell_texts).alias("line", "text"),
    )
    cells = cells.withColumn("text", concat(lit(","), "text"))
    cells = cells.unionByName(
        _build_line_prefixes(report, per, list(labels.values())),
        allowMissingColumns=True,
    )

    num_partitions = get_shuffle_partitions(spark)
    partitioned = cells.repartitionByRange(
        num_partitions, *keys, "line", "place"
    ).withColumn("task", spark_partition_id())
    chunks = partitioned.repartitionById(num_partitions, "task").groupBy("task", *keys)
    chunks = chunks.agg(
        expr("listagg(text) WITHIN GROUP (ORDER BY line, place)").alias("text")
    )
    write_text_files(chunks, path, keys, SHEET_FILE)


def _build_line_prefixes(
    report: DataFrame, per: DataFrame | None, labels: list[str]
) -> DataFrame:
    """Build the prefix of each line of each file: the previous line's terminator and the row label."""
    keys = per.columns if per else []
    challenges = report.select(*keys, lit(1).alias("challenges"))
    by_file = (
        challenges.unionByName(per, allowMissingColumns=True) if per else challenges
    ).groupBy(*keys)
    # An empty cell that is alone in its line has to be quoted, or readers would skip the line.
    first_cell = when(count("challenges") == 0, '""').otherwise("")
    prefixes = array(
        first_cell, *(concat(lit("\n"), quote(lit(label))) for label in labels)
    )
    return by_file.agg(prefixes.alias("starts")).select(
        *keys, posexplode("starts").alias("line", "text")
    )


def read_sheets(spark: SparkSession, path: str, per: Sequence[str] = ()) -> DataFrame:
    """Read the output of :func:`write_sheets` as one row per cell, with 1-based line and column numbers."""
    text_df = spark.read.text(
        files.escape_glob(path), wholetext=True, recursiveFileLookup=True
    )
    sheets = text_df.select(
        *map(_extract_partition_value, per),
        split_records(col("value")).alias("records"),
    )
    grids = sheets.withColumn("grid", transform("records", split_fields))
    transposed = transform(
        col("grid")[0], lambda _, index: transform("grid", lambda line: line[index])
    )
    by_column = grids.withColumn(
        "labels", transform("grid", lambda line: unquote(line[0]))
    ).select(*per, "labels", posexplode(transposed).alias("column_no", "cells"))
    by_cell = by_column.select("*", posexplode("cells").alias("line_no", "cell"))
    return by_cell.filter((col("column_no") > 0) & (col("line_no") > 0)).select(
        *per,
        "line_no",
        "column_no",
        get("labels", "line_no").alias("metric"),
        unquote(col("cells")[0]).alias("challenge"),
        nullif("cell", lit("")).cast("double").alias("figure"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header, keeping spaces and doubling quotes. Nested values become JSON."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    flat_columns = (
        (
            to_json(column) if isinstance(field.dataType, nested_types) else col(column)
        ).alias(field.name)
        for column, field in zip(renamed_df.columns, df.schema)
    )
    renamed_df.select(*flat_columns).write.csv(
        path,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def format_summary_lines(labels: Mapping[str, str]) -> Column:
    """Format a row's counters as ``label: value`` lines, in the order of ``labels``."""
    return concat_ws(
        "\n",
        *(concat(lit(f"{label}: "), col(column)) for column, label in labels.items()),
    )


def _format_metrics(report: DataFrame, metrics: list[str]) -> list[Column]:
    # A sheet column has a single type, so if any metric is a double, counts are written like 2.0.
    is_double = {metric: dict(report.dtypes)[metric] == "double" for metric in metrics}
    suffix = ".0" if any(is_double.values()) else ""
    texts = (
        concat(col(metric).cast("string"), lit("" if is_double[metric] else suffix))
        for metric in metrics
    )
    return [coalesce(text, lit("")) for text in texts]


def _extract_partition_value(name: str) -> Column:
    return (
        regexp_extract("_metadata.file_path", rf".*/{name}=([^/]*)/", 1)
        .try_cast("bigint")
        .alias(name)
    )
