"""Detect and redact personally identifiable information (PII) and the terms that disclose it.

Masking a phone number achieves little if its owner's rare name remains next to it. Every identifier
is therefore treated as a protected entity, and corpus statistics measure how much each co-occurring
word reveals about it. A word discloses an entity if their pointwise mutual information (PMI) is nearly
all of the entity's information content (Sánchez and Batet, "C-sanitized"). Every occurrence of such a
word is generalised to its prefix, or removed if the prefix still discloses an entity.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fundtally.llm.arrays import value_counts
from fundtally.llm.documents import deduplicate_documents, select_texts
from fundtally.llm.identifiers import ALL_KINDS, IdentifierKind
from fundtally.llm.sieves import DEFAULT_SLOTS, build_bitmap_filter, split_by_membership
from fundtally.llm.words import WordSpans, letters_and_digits
from fundtally.llm.workers import map_texts, slice_batches
from fundtally.operators.joins import lookup_join, tiled_join
from fundtally.session import materialize, release, replace_materialized

MAX_DISCLOSURE = 0.95
# Minimum support. Below this, any rare word that co-occurs with an identifier by chance would appear to disclose it.
MIN_TEXTS = 3
# Relative tolerance on the pruning bounds, so that floating-point error never excludes a term.
FLOAT_TOLERANCE = 1e-9
STEM_LENGTH = 3
TERM_KIND = "term"
SLICES_PER_FLUSH = 256
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def detect_pii(
    docs: DataFrame,
    kinds: Sequence[IdentifierKind] = ALL_KINDS,
    max_disclosure: float = MAX_DISCLOSURE,
    min_texts: int = MIN_TEXTS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``identifiers`` (by kind, then offset) and disclosing ``terms`` (by offset).

    Both are arrays of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``replacement``.
    A word is disclosing if it reveals at least ``max_disclosure`` of an entity and co-occurs with it, at
    any distance, in at least ``min_texts`` distinct texts; duplicate texts count once towards that minimum.
    Identifiers are detected regardless of frequency and include secrets by default. An empty or null
    text has no spans; see :mod:`fundtally.llm` for other edge cases.
    """
    texts = select_texts(docs)
    scanned = materialize(_scan_documents(texts, kinds))
    disclosing_terms = _find_disclosing_terms(texts, scanned, max_disclosure, min_texts)
    with _broadcast_term_filter(disclosing_terms) as term_filter:
        occurrences = lookup_join(
            _find_term_occurrences(texts, kinds, term_filter),
            disclosing_terms,
            "term",
            "left_semi",
        )
        detections = scanned.select("doc_id", "identifiers").join(
            _collect_term_spans(occurrences, disclosing_terms), "doc_id", "left"
        )
        detections = materialize(
            detections.withColumn("terms", coalesce("terms", array().cast(SPANS_TYPE)))
        )
    release(scanned, disclosing_terms)
    return detections


def _collect_term_spans(
    occurrences: DataFrame, disclosing_terms: DataFrame
) -> DataFrame:
    occurrences = lookup_join(
        occurrences,
        disclosing_terms.select(
            col("term").alias("stem"), lit(True).alias("stem_is_risky")
        ),
        "stem",
    )
    has_safe_stem = col("stem_is_risky").isNull() & (
        col("end") - col("start") > STEM_LENGTH
    )
    replacement = (
        when(has_safe_stem, concat("opening", lit("*")))
        .otherwise("")
        .alias("replacement")
    )
    span = struct(lit(TERM_KIND).alias("kind"), "start", "end", replacement)
    return occurrences.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("terms")
    )


def redact_pii(docs: DataFrame, **options) -> DataFrame:
    """Replace the spans found by :func:`detect_pii` in ``text``, preserving all other columns of ``docs``.

    Texts without spans, including nulls, are unchanged. Overlapping spans are merged into one replacement.
    """
    docs = deduplicate_documents(docs)
    doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    spans = detect_pii(docs, **options).select(
        doc_id, concat("identifiers", "terms").alias("spans")
    )
    spans = spans.filter(array_size("spans") > 0)
    candidate_docs, clean_docs = split_by_membership(docs, spans, "doc_id")
    joined = candidate_docs.select("doc_id", struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )
    redacted_text = arrow_udf(_replace_spans, "string")("row.text", "spans")
    return clean_docs.union(
        joined.select(col("row").withField("text", redacted_text).alias("row")).select(
            "row.*"
        )
    )


def _replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = spans.is_valid()
    redacted = []
    for raw, text_spans in zip(
        texts.filter(has_spans).cast(pa.large_binary()).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    ):
        text = raw.decode(errors="replace")
        parts = []
        cursor = 0
        for span in sorted(text_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        redacted.append("".join([*parts, text[cursor:]]))
    return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))


def _tokenise_and_stem(texts: pa.Array) -> tuple[WordSpans, np.ndarray, np.ndarray]:
    """Lowercase and tokenise ``texts``, returning the word spans, word hashes and stem hashes."""
    words = WordSpans(pc.utf8_lower(texts), letters_and_digits)
    return (
        words,
        words.hashes().view(np.int64),
        ~words.hashes(words.opening_ends(STEM_LENGTH)).view(np.int64),
    )


def _find_identifiers(
    texts: pa.Array, kinds: Sequence[IdentifierKind]
) -> dict[int, list[tuple[str, int, int, int]]]:
    """Map the index of each row that contains identifiers to their ``(kind, start, end, entity hash)`` tuples."""
    spans_by_row = defaultdict(list)
    for kind in kinds:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, kind.hint)
        ).to_pylist():
            text = texts[row].as_py()
            for start, end in kind.spans(text):
                entity_hash = xxhash.xxh3_64_intdigest(
                    f"{kind.name}:{kind.normalise(text[start:end])}".encode()
                )
                spans_by_row[row].append((kind.name, start, end, entity_hash >> 1))
    return spans_by_row


def _get_overlapping_words(words: WordSpans, row: int, start: int, end: int) -> slice:
    """Return the slice of ``words`` that overlaps a character span in the given row."""
    offset = words.character_starts.searchsorted(words.text_bounds[row])
    first_byte, end_byte = words.character_starts[[offset + start, offset + end]]
    return slice(
        words.ends.searchsorted(first_byte, "right"),
        words.starts.searchsorted(end_byte),
    )


def _non_identifier_mask(words: WordSpans, spans_by_row: dict[int, list]) -> np.ndarray:
    mask = np.ones(len(words.starts), bool)
    for row, spans in spans_by_row.items():
        for _, start, end, _ in spans:
            mask[_get_overlapping_words(words, row, start, end)] = False
    return mask


def _scan_documents(texts: DataFrame, kinds: Sequence[IdentifierKind]) -> DataFrame:
    """Extract each document's ``identifiers``, distinct ``entities`` and, if it has any, the ``terms`` outside them."""

    def scan_batch(batch: pa.RecordBatch) -> dict:
        spans_by_row = _find_identifiers(batch["text"], kinds)
        words, *hash_arrays = _tokenise_and_stem(
            batch["text"].take(pa.array(list(spans_by_row), pa.int64()))
        )
        mask = _non_identifier_mask(words, dict(enumerate(spans_by_row.values())))
        columns = {
            name: [[]] * len(batch) for name in ("identifiers", "entities", "terms")
        }
        for i, (row, spans) in enumerate(spans_by_row.items()):
            word_slice = slice(*words.bounds[i : i + 2])
            columns["identifiers"][row] = [
                (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in spans
            ]
            columns["entities"][row] = list({entity for *_, entity in spans})
            columns["terms"][row], _ = value_counts(
                np.concatenate(
                    [hashes[word_slice][mask[word_slice]] for hashes in hash_arrays]
                )
            )
        return {"doc_id": batch["doc_id"], "digest": batch["digest"], **columns}

    schema = f"doc_id long, digest long, identifiers {SPANS_TYPE}, entities array<long>, terms array<long>"
    return map_texts(texts.withColumn("digest", xxhash64("text")), scan_batch, schema)


def _find_disclosing_terms(
    texts: DataFrame, scanned: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Return a materialized table of each ``term`` whose PMI with some entity reaches the disclosure threshold.

    Of N documents, let e contain the entity, t the term and b both. The term discloses the entity if and
    only if t <= b (N / e) ^ (1 - max_disclosure), and b is at most e. Terms are therefore counted first
    and pruned by this bound, and only the remaining candidates are paired with entities in a tiled join.
    """
    num_docs = scanned.count()
    slack = F.pow(num_docs / col("with_entity"), 1 - max_disclosure) * (
        1 + FLOAT_TOLERANCE
    )
    mentions = materialize(_collect_entity_mentions(scanned, min_texts))
    doc_bounds = mentions.groupBy("doc_id", "copies").agg(
        F.max(slack).alias("slack"), F.max(col("with_entity") * slack).alias("reach")
    )
    entity_docs = (
        scanned.filter(array_size("entities") > 0)
        .select("doc_id", "terms")
        .join(doc_bounds, "doc_id")
    )
    doc_terms = materialize(
        entity_docs.withColumn("term", explode("terms")).drop("terms")
    )
    max_doc_freq = least(F.sum("copies") * F.max("slack"), F.max("reach"))
    candidate_bound = when(
        (count("*") >= min_texts) & (F.sum("copies") <= max_doc_freq), max_doc_freq
    )
    candidate_terms = materialize(
        doc_terms.groupBy("term").agg(candidate_bound.alias("most")).dropna()
    )
    with _broadcast_term_filter(candidate_terms) as term_filter:
        rare_terms = candidate_terms.join(
            _compute_document_frequencies(texts, term_filter), "term"
        ).filter("with_term <= most")
        doc_terms = replace_materialized(
            doc_terms,
            lookup_join(doc_terms, rare_terms, "term", "inner").select(
                "doc_id", "term", "with_term"
            ),
        )

    pairs = tiled_join(mentions, doc_terms, ["doc_id"]).filter(
        col("with_term") <= col("with_entity") * slack
    )
    cooccurrences = pairs.groupBy("entity", "term", "with_entity", "with_term")
    cooccurrences = cooccurrences.agg(
        F.sum("copies").alias("with_both"), count("*").alias("texts")
    )
    information_content = log(num_docs / col("with_entity"))
    disclosure = try_divide(
        information_content + log(col("with_both") / col("with_term")),
        information_content,
    )
    disclosing_pairs = cooccurrences.filter(
        (col("texts") >= min_texts) & (disclosure >= max_disclosure)
    )
    disclosing_terms = materialize(disclosing_pairs.select("term").distinct())
    release(mentions, doc_terms, candidate_terms)
    return disclosing_terms


def _collect_entity_mentions(scanned: DataFrame, min_texts: int) -> DataFrame:
    """Return one row per entity and distinct text, keyed by the text's lowest ``doc_id``.

    ``copies`` counts the documents with that text, and ``with_entity`` those that contain the entity.
    Entities in fewer than ``min_texts`` texts cannot reach the minimum support and are dropped. Entities
    that occur in exactly the same texts are disclosed by the same terms, so only one representative is kept.
    """
    texts = scanned.filter(array_size("entities") > 0).groupBy("digest", "entities")
    texts = texts.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    mentions = texts.select("doc_id", "copies", explode("entities").alias("entity"))
    doc_set_hashes = {
        name: bit_xor(xxhash64(lit(name), "doc_id")).alias(name)
        for name in ("high", "low")
    }
    counts = F.sum("copies").alias("with_entity"), count("*").alias("texts")
    entities = (
        mentions.groupBy("entity")
        .agg(*counts, *doc_set_hashes.values())
        .filter(col("texts") >= min_texts)
    )
    representatives = entities.groupBy("with_entity", *doc_set_hashes).agg(
        F.min("entity").alias("entity")
    )
    return lookup_join(
        mentions, representatives.drop(*doc_set_hashes), "entity", "inner"
    )


@contextmanager
def _broadcast_term_filter(
    terms: DataFrame,
) -> Iterator[Callable[[np.ndarray], np.ndarray]]:
    """Broadcast a bitmap filter of ``terms`` and yield a membership test for use in tasks.

    The test may return false positives but never false negatives. The broadcast is destroyed on exit.
    """
    bitmap = terms.sparkSession.sparkContext.broadcast(
        build_bitmap_filter(terms.select("term")).first().bits
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        byte = np.frombuffer(bitmap.value, np.uint8).take(
            (hashes & DEFAULT_SLOTS - 1) >> 3
        )
        return (byte >> (hashes.astype(np.uint8) & 7) & 1).view(bool)

    try:
        yield might_contain
    finally:
        bitmap.destroy()


def _compute_document_frequencies(
    texts: DataFrame, term_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Count the documents (``with_term``) containing each term that passes ``term_filter``, pre-aggregating in each task."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words, *hash_arrays = _tokenise_and_stem(batch["text"])
        terms = np.concatenate(hash_arrays)
        rows = np.tile(words.rows, len(hash_arrays))
        indices = np.flatnonzero(term_filter(terms))
        encoded = pa.array(terms[indices]).dictionary_encode()
        term_doc_pairs, _ = value_counts(
            encoded.indices.to_numpy().astype(np.int64) << 32 | rows[indices]
        )
        return pa.table(
            {"term": encoded.dictionary, "documents": np.bincount(term_doc_pairs >> 32)}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = map(count_batch, slice_batches(batches))
        while tables := list(islice(batch_counts, SLICES_PER_FLUSH)):
            totals = (
                pa.concat_tables(tables)
                .group_by("term", use_threads=False)
                .aggregate([("documents", "sum")])
            )
            yield from pa.table(
                {"term": totals["term"], "documents": totals["documents_sum"]}
            ).to_batches()

    partial_counts = texts.select("text").mapInArrow(
        aggregate_partition, "term long, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _find_term_occurrences(
    texts: DataFrame,
    kinds: Sequence[IdentifierKind],
    term_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the offsets of words that pass ``term_filter`` and do not overlap an identifier."""

    def locate_terms(batch: pa.RecordBatch) -> dict:
        words, terms, stems = _tokenise_and_stem(batch["text"])
        is_candidate = term_filter(terms)
        rows = np.unique(words.rows[is_candidate]).tolist()
        identifiers = _find_identifiers(
            batch["text"].take(pa.array(rows, pa.int64())), kinds
        )
        indices = np.flatnonzero(
            is_candidate
            & _non_identifier_mask(
                words, {rows[i]: spans for i, spans in identifiers.items()}
            )
        )
        original_texts = {row: batch["text"][row].as_py() for row in rows}
        byte_offsets = np.stack(
            [
                words.text_bounds[words.rows[indices]],
                words.starts[indices],
                words.ends[indices],
            ]
        )
        text_offsets, starts, ends = words.character_starts.searchsorted(byte_offsets)
        starts, ends = starts - text_offsets, ends - text_offsets
        return {
            "doc_id": batch["doc_id"].take(words.rows[indices]),
            "term": terms[indices],
            "stem": stems[indices],
            "start": starts,
            "end": ends,
            "opening": [
                original_texts[row][start : start + STEM_LENGTH]
                for row, start in zip(words.rows[indices], starts)
            ],
        }

    return map_texts(
        texts,
        locate_terms,
        "doc_id long, term long, stem long, start int, end int, opening string",
    )
