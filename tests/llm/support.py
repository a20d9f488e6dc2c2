"""Small test corpora and reference tokenizers for the corpus tests."""

import random
import re
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fundtally.llm.pre_tokens import PRE_TOKEN_PATTERN
from fundtally.llm.queries import MULTILINGUAL_VOCABULARY, PACKING_VOCABULARY
from fundtally.llm.vocabulary import read_ranks, get_vocabulary_path

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tas",
    "vu",
    "zé",
    "po",
    "shi",
    "nar",
    "bel",
    "gö",
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "row",
    "key",
    "digest",
    "size",
    "line",
    "spans",
    "score",
    "toxic",
    "kept",
    "keep_id",
    "ids",
    "piece",
    "shard",
    "rejected_id",
    "component_id",
    "odd.name",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def create_jvm_df(spark, rows, schema_ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` that Spark can read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def create_documents_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame. IDs start at 0 unless ``texts`` is a dict keyed by ID."""
    return create_jvm_df(
        spark,
        texts.items() if isinstance(texts, dict) else enumerate(texts),
        "doc_id long, text string",
    )


def uses_python_worker(*plans: str) -> bool:
    return any(re.search("Python|Pandas|Arrow", plan) for plan in plans)


LONG_TEXT = generate_text(99, 60_000)
# Expected text per ID once EDGE_CASE_ROWS is deduplicated and its nulls are handled.
EDGE_CASE_TEXTS = {
    -5: generate_text(1, 30),
    1: "",
    2: "",
    3: " \n\t",
    4: generate_text(1, 30),
    5: "later text",
    2**62: LONG_TEXT,
}
EDGE_CASE_ROWS = [
    *{**EDGE_CASE_TEXTS, 1: None}.items(),
    (4, generate_text(1, 30)),
    (5, "earlier text"),
    (None, generate_text(2, 30)),
    (None, None),
]


def index_by_key(df, key="doc_id") -> dict:
    """Collect ``df`` into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


@cache
def library_encoding() -> tiktoken.Encoding:
    ranks = read_ranks(get_vocabulary_path(MULTILINGUAL_VOCABULARY))
    return tiktoken.Encoding(
        "library", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_for_packing(text: str) -> list[int]:
    return library_tokenizer().encode(text, add_special_tokens=False).ids
