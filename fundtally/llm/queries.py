"""Queries that run each operator, with its production settings, on the tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    regexp_extract,
    sha2,
    size,
    transform,
)

from fundtally.llm.byte_bpe import decode_documents, encode_documents
from fundtally.llm.chat_format import format_conversations
from fundtally.llm.documents import read_corpus_table
from fundtally.llm.embedding_dedup import find_similar_embeddings
from fundtally.llm.exact_dedup import find_exact_duplicates
from fundtally.llm.identifiers import PII_KINDS
from fundtally.llm.jaccard_join import find_near_duplicates
from fundtally.llm.memory import trim_jvm_native_memory
from fundtally.llm.pii import detect_pii
from fundtally.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    apply_quality_rules,
)
from fundtally.llm.toxicity import score_toxicity
from fundtally.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, extract_path
from fundtally.llm.vocabulary import TOKEN_ID_DTYPE, get_vocabulary_path
from fundtally.operators.joins import lookup_join

NUM_FOLDS = 5
PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, first trimming native memory freed by earlier jobs, since a session may run many."""
    trim_jvm_native_memory(spark)
    return read_corpus_table(spark, folder, name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels so that accuracy can be measured."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    train_labels = _read_input(spark, folder, "labels").filter(~is_held_out)
    scores = score_toxicity(_read_input(spark, folder, "documents"), train_labels)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of another."""
    return format_conversations(_read_input(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it passes all rules."""
    results = apply_quality_rules(
        _read_input(spark, folder, "documents"), report=QUALITY_METRICS
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return results.select(
        "doc_id", *QUALITY_METRICS, base_failed.alias("base_failed"), "kept"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% Jaccard similarity of four-word shingles."""
    return find_near_duplicates(
        _read_input(spark, folder, "documents"), words=4, threshold=0.85
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(_read_input(spark, folder, "documents"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    vocabulary_path = get_vocabulary_path(MULTILINGUAL_VOCABULARY)
    encoded = encode_documents(_read_input(spark, folder, "documents"), vocabulary_path)
    return decode_documents(encoded, vocabulary_path).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their offsets, and all its sensitive spans.

    Secrets are included in the spans and counts but excluded from the digest.
    """
    pii_spans = F.filter(
        "identifiers", lambda span: span.kind.isin([kind.name for kind in PII_KINDS])
    )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_identifiers(kind: str) -> Column:
        return (
            size(F.filter("identifiers", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(_read_input(spark, folder, "documents")).select(
        "doc_id",
        *(count_identifiers(kind.name) for kind in PII_KINDS),
        sha2(format_spans(pii_spans), 256).alias("base_sha256"),
        format_spans(concat("identifiers", "terms")).alias("spans"),
        count_identifiers("secret"),
        (size("identifiers") + size("terms")).cast("long").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    A number at the end of the URL path is parsed as a ``doc_id``, and that document's quality label
    becomes the page's outcome. Other pages are treated as unlabelled.
    """
    pages = _read_input(spark, folder, "pages")
    doc_id = regexp_extract(
        extract_path("url"), r"/([0-9]+)(/|\.html?)?\z", 1
    ).try_cast("long")
    labels = (
        _read_input(spark, folder, "labels")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    outcomes = lookup_join(
        pages.select("url", doc_id.alias("doc_id")), labels, "doc_id", "inner"
    )
    return filter_urls(pages, outcomes, URL_RULES)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group within its label, at a cosine similarity of 0.93."""
    return find_similar_embeddings(
        _read_input(spark, folder, "embeddings"), threshold=0.93, within=["label"]
    )
