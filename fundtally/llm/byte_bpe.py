"""Byte-level BPE encoding that splits long texts into overlapping chunks to parallelize across tasks.

A chunk may start in the middle of a pre-token, so its first boundaries may be wrong. Adjacent chunks
agree from the first pre-token boundary they share in their overlap. The text is re-split at these
sync points into pieces that encode exactly as they would within the full text.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    lag,
    lead,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    substr,
    substring,
    transform,
    zeroifnull,
)

from fundtally.llm.documents import select_texts
from fundtally.llm.expressions import let
from fundtally.llm.pre_tokens import CONTEXT_LENGTH, find_pre_token_boundaries
from fundtally.llm.vocabulary import TOKEN_ID_DTYPE, SharedVocabulary, opened
from fundtally.llm.words import to_utf8_buffer
from fundtally.llm.workers import (
    from_binary_array,
    map_texts,
    prepare_workers,
    to_binary_array,
)
from fundtally.session import get_shuffle_partitions

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def encode_documents(
    docs: DataFrame,
    vocabulary: str | os.PathLike,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode each document, returning its ``doc_id`` and token ``ids`` as little-endian uint32 bytes.

    ``vocabulary`` is the path to a rank file. The ids do not depend on ``chunk_chars`` or ``overlap``.
    Empty or null text produces no tokens; see :mod:`fundtally.llm` for other edge cases.
    """
    if not CONTEXT_LENGTH < overlap <= chunk_chars:
        raise ValueError(
            f"The overlap must exceed {CONTEXT_LENGTH} characters and fit in a chunk."
        )
    shared_vocab = SharedVocabulary.read(docs.sparkSession, vocabulary)
    texts = select_texts(docs)

    def encode(batch: pa.RecordBatch) -> dict:
        ids, offsets = opened(shared_vocab).encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "piece": batch["piece"],
            "ids": to_binary_array(ids.astype(TOKEN_ID_DTYPE), offsets),
        }

    # Texts that fit in one chunk need no merging, so they skip the shuffle.
    fits_in_chunk = length("text") <= chunk_chars
    short_docs = texts.filter(fits_in_chunk).withColumn("piece", lit(0).cast("long"))
    chunks = _split_into_chunks(texts.filter(~fits_in_chunk), chunk_chars, overlap)
    pieces = _merge_chunks(_pre_tokenise(chunks, chunk_chars, overlap), chunk_chars)
    short_docs, pieces = (
        map_texts(df, encode, "doc_id long, piece long, ids binary")
        for df in (short_docs, pieces)
    )
    long_docs = pieces.groupBy("doc_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids")
    )
    return short_docs.drop("piece").unionByName(long_docs)


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    def add_overlaps(segments: Column) -> Column:
        return transform(
            segments,
            lambda segment, i: concat_ws(
                "", segment, substring(get(segments, i + 1), 1, overlap)
            ),
        )

    chunks = let(
        regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0), add_overlaps
    )
    exploded = texts.select("doc_id", posexplode_outer(chunks).alias("chunk", "text"))
    return exploded.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc_id", "chunk"
    )


def _pre_tokenise(chunks: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Add the pre-token boundaries in each chunk's ``head`` and ``tail`` overlaps, relative to the overlap's start."""

    def find_boundaries(batch: pa.RecordBatch) -> dict:
        heads, tails = [], []
        for i, text in enumerate(batch["text"].to_pylist()):
            utf8_bytes, offsets = to_utf8_buffer(batch["text"].slice(i, 1))
            byte_boundaries = find_pre_token_boundaries(utf8_bytes, offsets)
            char_boundaries = byte_boundaries - np.flatnonzero(
                utf8_bytes & 0xC0 == 0x80
            ).searchsorted(byte_boundaries)
            heads.append(char_boundaries[char_boundaries < overlap].tolist())
            # Whitespace splitting depends on the following text, so a piece must not end in whitespace.
            stable_boundaries = char_boundaries[
                (char_boundaries >= chunk_chars)
                & (char_boundaries <= len(text) - CONTEXT_LENGTH)
            ].tolist()
            tails.append(
                [
                    end - chunk_chars
                    for end in stable_boundaries
                    if not text[end - 1].isspace()
                ]
            )
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "head": heads,
            "tail": tails,
        }

    return map_texts(
        chunks,
        find_boundaries,
        "doc_id long, chunk int, text string, head array<int>, tail array<int>",
    )


def _merge_chunks(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Return the ``text`` of each ``piece`` between sync points. Chunks with no shared boundary stay in one piece."""
    chunk_window = Window.partitionBy("doc_id").orderBy("chunk")
    with_sync_points = chunks.withColumn(
        "seam", array_min(array_intersect("head", lag("tail").over(chunk_window)))
    )
    start = zeroifnull("seam")
    end = zeroifnull(lead("seam").over(chunk_window)) + chunk_chars
    trimmed_text = substr("text", start + 1, end - start)
    trimmed = with_sync_points.withColumns(
        {"piece": count("seam").over(chunk_window), "text": trimmed_text}
    )
    pieces = trimmed.groupBy("doc_id", "piece").agg(
        expr("listagg(text) WITHIN GROUP (ORDER BY chunk)").alias("text")
    )
    return pieces.repartition(
        get_shuffle_partitions(chunks.sparkSession), "doc_id", "piece"
    )


def decode_documents(encoded: DataFrame, vocabulary: str | os.PathLike) -> DataFrame:
    """Decode token ids to raw bytes, returning ``doc_id``, ``ids`` and ``decoded``. Null ids are treated as empty."""
    prepare_workers(encoded.sparkSession)
    shared_vocab = SharedVocabulary.read(encoded.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "decoded",
                to_binary_array(
                    *opened(shared_vocab).decode(
                        *from_binary_array(batch["ids"], TOKEN_ID_DTYPE)
                    )
                ),
            )

    token_ids = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return token_ids.mapInArrow(decode, "doc_id long, ids binary, decoded binary")
