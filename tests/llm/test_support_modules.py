from pyspark.sql.functions import col, count_if

from fundtally.llm.documents import drop_documents
from fundtally.llm.memory import trim_jvm_native_memory
from fundtally.llm.sieves import prefilter_by_key, split_by_membership
from tests.support import assert_rows


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter_by_key(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") % 10 == 0), count_if(col("id") % 10 != 0)
    ).first()
    assert true_positives == 20_000 and false_positives < 500
    assert_rows(prefilter_by_key(spark.range(10), spark.range(0), "id"), [])


def test_trims_jvm_native_memory_when_supported(spark):
    report = trim_jvm_native_memory(spark)
    assert report is None or "trim native heap" in report.lower()


def test_most_rows_bypass_join_when_dropping_few_documents(spark):
    docs_df = spark.range(50_000).toDF("doc_id")
    rejected_df = spark.range(0, 50_000, 50).toDF("doc_id")
    assert (
        1_000 <= split_by_membership(docs_df, rejected_df, "doc_id")[0].count() < 2_500
    )
    remaining_df = drop_documents(
        docs_df.selectExpr("int(doc_id)", "'' AS text"), rejected_df
    )
    assert_rows(
        remaining_df.groupBy(col("doc_id") % 50 == 0).count(), [(False, 49_000)]
    )
