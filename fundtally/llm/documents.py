"""Read corpus tables, and deduplicate and filter documents by id."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from fundtally import files
from fundtally.llm.sieves import split_by_membership


def read_corpus_table(
    spark: SparkSession, directory: str | os.PathLike, name: str
) -> DataFrame:
    """Read the Parquet table ``name`` from ``directory``."""
    return spark.read.parquet(
        files.escape_glob(f"{os.fspath(directory).rstrip('/')}/{name}.parquet")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep the row with the maximum ``text`` for each non-null ``doc_id``, preserving all columns.

    The ids are checked for duplicates first, to avoid shuffling text when they are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        rows.groupBy("doc_id")
        .agg(max_by("row", struct("text", to_json("row"))).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return a unique ``doc_id`` and a non-null ``text`` for each document."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_documents(
        docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``rejected``, preserving all columns.

    A map-side membership filter on the rejected ids rules out most documents, so only possible matches are shuffled.
    """
    rejected_ids = rejected.select(
        col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    )
    candidates, unmatched = split_by_membership(
        deduplicate_documents(docs), rejected_ids, "doc_id"
    )
    rejected_ids = rejected_ids.toDF("rejected_id")
    return unmatched.union(
        candidates.join(
            rejected_ids, col("doc_id") == rejected_ids["rejected_id"], "left_anti"
        )
    )
