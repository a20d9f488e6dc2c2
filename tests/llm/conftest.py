import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_jvm_df,
)
from tests.support import read_table_rows, settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def odd_docs(spark):
    """Edge cases: null, empty, blank, duplicate and very long texts, duplicate and null IDs, and conflicting column names."""
    docs_df = create_jvm_df(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    return docs_df.select(
        lit(None).cast("string").alias("lang"),
        "*",
        *(lit("own").alias(c) for c in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="package")
def no_docs(spark):
    return create_documents_df(spark, [])


@pytest.fixture(scope="package")
def sample_texts(medium) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_table_rows(medium, "documents")
    }
