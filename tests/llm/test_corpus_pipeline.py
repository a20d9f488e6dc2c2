"""Tests for the corpus pipeline. All insults, addresses and credentials are synthetic."""

import corpus_pipeline
from tests.llm.support import create_documents_df, create_jvm_df


def write_labels(spark, data_dir, rows) -> str:
    create_jvm_df(spark, rows, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.run_pipeline(spark, write_labels(spark, tmp_path, [])).collect()
        == []
    )
