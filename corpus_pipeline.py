"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Every stage
except the last preserves the input columns. Edge cases are handled as described in
:mod:`fundtally.llm`, except that null text stays null until the packing stage.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from fundtally.llm.documents import drop_documents, read_corpus_table
from fundtally.llm.exact_dedup import find_exact_duplicates
from fundtally.llm.jaccard_join import find_near_duplicates
from fundtally.llm.memory import trim_jvm_native_memory, shrink_executor_heaps
from fundtally.llm.packing import pack_documents
from fundtally.llm.pii import redact_pii
from fundtally.llm.queries import PACKING_VOCABULARY
from fundtally.llm.toxicity import score_toxicity
from fundtally.llm.vocabulary import get_vocabulary_path
from fundtally.session import materialize, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(apply: Stage) -> Stage:
    """Decorate a stage to release unused memory before it runs and again before its result is written."""

    def release_memory(spark: SparkSession) -> None:
        shrink_executor_heaps(spark)
        trim_jvm_native_memory(spark)

    @wraps(apply)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory(spark)
        result = apply(spark, docs, sf_dir)
        release_memory(spark)
        return result

    return wrapper


@_with_memory_release
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    scores = score_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_documents(docs, scores.filter("toxic"))


@_with_memory_release
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the highest id. Null and empty texts are treated as equal."""
    return drop_documents(docs, find_exact_duplicates(docs).filter(~col("kept")))


@_with_memory_release
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_documents(
        docs, find_near_duplicates(docs).filter(col("doc_id") != col("component_id"))
    )


@_with_memory_release
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact identifiers, secrets and the words that disclose them, and update ``n_chars`` if present."""
    redacted = redact_pii(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


@_with_memory_release
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each segment with its token ids and their checksum."""
    return pack_documents(docs, get_vocabulary_path(PACKING_VOCABULARY)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
