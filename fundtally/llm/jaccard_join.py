"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

This is a grouped prefix join (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins"). With
shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Sets with
the same size and prefix form a group, group pairs are filtered, and only then are their members compared.

A cluster of near duplicates has quadratically many edges, but only a few are needed to connect it. Each
set is therefore first compared with the most typical candidate for its group. Sets that match form a star
cluster, and the full join only searches for edges between stars. This preserves the connected components.
"""

import itertools
import operator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fundtally.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64
from fundtally.llm.documents import select_texts
from fundtally.llm.sieves import prefilter_by_key
from fundtally.llm.words import WordSpans, non_blanks
from fundtally.llm.workers import map_texts, to_list_array
from fundtally.operators.graphs import connected_components, to_undirected_edges
from fundtally.operators.joins import lookup_join, tiled_join
from fundtally.session import materialize, release, replace_materialized

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
# The prefilter samples this multiple of the fraction of shingles in which matching sets may differ.
PREFILTER_MARGIN = Fraction(3, 2)
# A 256-bit parity signature: each of a set's shared shingles flips one bit in these columns.
PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]


def find_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    A document's shingles are its distinct n-grams of length ``words``, or a single shingle of all its words if
    it is shorter. Words are split on ASCII whitespace, ASCII letters are lowercased, and shingles are compared
    by 64-bit hash. Two documents match if their Jaccard similarity is at least ``threshold``. Null texts and
    texts without words match nothing; for other edge cases see :mod:`fundtally.llm`.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = select_texts(docs)
    flagged_docs = _prefilter_documents(texts, words, min_jaccard)
    candidates = flagged_docs.filter("hopeful AND doc_id = set_id")
    sets = materialize(
        build_shingle_sets(
            prefilter_by_key(texts, candidates, "doc_id").join(
                candidates, "doc_id", "left_semi"
            ),
            words,
        )
    )
    profiles = materialize(
        _build_prefix_profiles(sets.withColumnRenamed("doc_id", "set_id"), min_jaccard)
    )
    members = materialize(_build_star_clusters(profiles, min_jaccard))
    components = _assign_components(
        members, _find_inter_cluster_edges(members, profiles, min_jaccard)
    )

    component_id = when(col("size") > 0, coalesce("component_id", "set_id")).otherwise(
        col("doc_id")
    )
    assignments = lookup_join(flagged_docs, components, "set_id").select(
        "doc_id", "size", component_id
    )
    result = materialize(assignments.toDF("doc_id", "n_shingles", "component_id"))
    release(flagged_docs, sets, profiles, members)
    return result


def build_shingle_sets(
    texts: DataFrame, words: int, sample_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Return each ``doc_id``, its set's ``size`` and ``digest``, and its ``shingles`` in a fraction of the hash range."""
    max_hash = np.uint64(max(int(sample_fraction * 2**64) - 1, 0))

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = _distinct_shingles(batch["text"], words)
        sampled_indices = np.flatnonzero(shingles <= max_hash)
        return {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in itertools.pairwise(offsets)
            ],
            "shingles": to_list_array(
                shingles[sampled_indices].view(np.int64),
                sampled_indices.searchsorted(offsets),
            ),
        }

    return map_texts(
        texts,
        shingle_batch,
        "doc_id long, size long, digest binary, shingles array<long>",
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = WordSpans(pc.ascii_lower(texts), non_blanks)
    # Zero-pad each text so that shingles never span two texts and short texts still fill one window.
    padded_hashes = np.zeros(len(words.starts) + len(texts) * width, np.uint64)
    padded_hashes[np.arange(len(words.starts)) + words.rows * width] = words.hashes()
    windows = np.lib.stride_tricks.sliding_window_view(padded_hashes, width).T
    window_hashes = reduce(
        lambda acc, word_hash: acc * GOLDEN_GAMMA + word_hash, windows
    )
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    shingles = mix64(
        window_hashes.take(
            concat_ranges(
                words.bounds[:-1] + np.arange(len(texts)) * width, shingle_counts
            )
        )
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return shingles[distinct_indices], distinct_indices.searchsorted(offsets)


def _prefilter_documents(
    texts: DataFrame, words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return each ``doc_id``, its set's ``size`` and ``set_id`` (lowest document id), and the candidate flag ``hopeful``.

    A set cannot match another if too many of its shingles are unique to it. A small sample of the hash
    range is enough to rule out most sets, so their remaining shingles are never shuffled.
    """
    sets = materialize(
        build_shingle_sets(
            texts, words, min(PREFILTER_MARGIN * (1 - min_jaccard), Fraction(1))
        )
    )
    distinct_sets = sets.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), first("shingles").alias("shingles")
    )
    frequencies = distinct_sets.select(
        "set_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    frequencies = frequencies.agg(
        F.min("set_id").alias("set_id"), count("*").alias("owners")
    )
    unique_counts = frequencies.filter(col("owners") == 1).groupBy("set_id").count()
    doc_stats = lookup_join(
        sets.drop("shingles"),
        distinct_sets.drop("shingles").join(unique_counts, "set_id", "left"),
        "digest",
    )
    max_overlap = col("size") - zeroifnull("count")
    is_candidate = (col("size") > 0) & (
        max_overlap * min_jaccard.denominator >= col("size") * min_jaccard.numerator
    )
    flagged_docs = materialize(
        doc_stats.select("doc_id", "size", "set_id", is_candidate.alias("hopeful"))
    )
    release(sets)
    return flagged_docs


def _build_prefix_profiles(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the sets that can match, with their ``shared`` shingles by ascending frequency, ``prefix`` and ``group``.

    The ``private`` shingles, which are unique to one set, would sort first. They can never match, so
    they are only counted, and sets that differ only in those shingles still fall into the same group.
    """
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter(col("count") > 1)
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    parity_index = pmod(shiftright("shingle", 6), lit(len(PARITY_COLUMNS)))
    sorted_sets = (
        lookup_join(postings, frequencies, "shingle", "inner")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            ),
            F.min("count").alias("rarest"),
            *(
                bit_xor(when(parity_index == i, bit_mask).otherwise(0)).alias(name)
                for i, name in enumerate(PARITY_COLUMNS)
            ),
        )
    )
    min_overlap = expr(
        f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) DIV {min_jaccard.denominator}"
    )
    num_shared = array_size("shared")
    prefix = F.slice("shared", 1, (num_shared - min_overlap + 1).cast("int"))
    profiles = (
        sets.select("set_id", "size")
        .join(sorted_sets, "set_id")
        .filter(num_shared >= min_overlap)
    )
    profiles = profiles.withColumns(
        {"private": col("size") - num_shared, "prefix": prefix}
    )
    return profiles.withColumn("group", xxhash64("size", "prefix"))


def _build_group_postings(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Return a posting (``shingle``, ``entry``) per prefix position of each group, further split by ``extra_keys``."""
    groups = members.groupBy("group", "size", "private", "prefix", *extra_keys).agg(
        count("*").alias("members"),
        F.min(struct("private", -col("rarest"), "set_id")).alias("most_typical"),
        *(bit_and(name).alias(f"all_{name}") for name in PARITY_COLUMNS),
        *(bit_or(name).alias(f"any_{name}") for name in PARITY_COLUMNS),
    )
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    remaining = (col("size") - col("private") - col("place")).alias("remaining")
    return exploded.select(
        "shingle", struct(*groups.drop("prefix").columns, remaining).alias("entry")
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    return (
        overlap * min_jaccard.denominator
        >= (total_size - overlap) * min_jaccard.numerator
    )


def _is_candidate_pair(left: Column, right: Column, min_jaccard: Fraction) -> Column:
    """Check whether members of two groups can match, assuming this is the first shingle their prefixes share.

    The overlap is bounded by the shingles remaining in either set from this position. The sets also differ in all
    their private shingles, plus one more for each parity bit on which the two groups always disagree.
    """
    total_size = left["size"] + right["size"]
    parity_mismatches = (
        bit_count(a[f"all_{name}"].bitwiseAND(bitwise_not(b[f"any_{name}"])))
        for name in PARITY_COLUMNS
        for a, b in ((left, right), (right, left))
    )
    min_differences = reduce(
        operator.add, parity_mismatches, left["private"] + right["private"]
    )
    return _meets_jaccard_threshold(
        least(
            left["remaining"],
            right["remaining"],
            shiftright(total_size - min_differences, 1),
        ),
        total_size,
        min_jaccard,
    )


def _verify(pairs: DataFrame, profiles: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the ``pairs`` whose sets ``one_id`` and ``other_id`` meet the Jaccard threshold."""
    joined = pairs
    for side in ("one", "other"):
        sets = profiles.select("set_id", "size", "shared").toDF(
            f"{side}_id", f"{side}_size", f"{side}_shared"
        )
        joined = lookup_join(joined, sets, f"{side}_id", "inner")
    overlap = size(array_intersect("one_shared", "other_shared")).cast("long")
    return joined.filter(
        _meets_jaccard_threshold(
            overlap, col("one_size") + col("other_size"), min_jaccard
        )
    ).select(*pairs.columns)


def _build_star_clusters(profiles: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Assign each set a ``star``: the id of the cluster centre it matched, or its own id otherwise."""
    postings = _build_group_postings(profiles)
    centres = postings.groupBy("shingle").agg(
        min_by("entry", "entry.most_typical").alias("centre")
    )
    candidates = lookup_join(postings, centres, "shingle", "inner").filter(
        _is_candidate_pair(col("entry"), col("centre"), min_jaccard)
    )
    group_centres = candidates.groupBy("entry.group").agg(
        F.min("centre.most_typical")["set_id"].alias("other_id")
    )
    pairs = lookup_join(
        profiles.select(col("set_id").alias("one_id"), "group"),
        group_centres,
        "group",
        "inner",
    ).drop("group")
    star_edges = _verify(
        pairs.filter("one_id != other_id"), profiles, min_jaccard
    ).toDF("set_id", "star")
    return (
        profiles.drop("shared")
        .join(star_edges, "set_id", "left")
        .withColumn("star", coalesce("star", "set_id"))
    )


def _find_inter_cluster_edges(
    members: DataFrame, profiles: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the pairs of star clusters that have a match between their members.

    For each shingle, groups in its largest star are joined only to groups outside that star, never to each other.
    """
    postings = _build_group_postings(members, "star")
    star_sizes = postings.groupBy("shingle", "entry.star").agg(
        F.sum("entry.members").alias("members")
    )
    largest_star = F.max(struct("members", "star")).alias("largest")
    multi_star_shingles = (
        star_sizes.groupBy("shingle")
        .agg(largest_star, count("*").alias("stars"))
        .filter("stars > 1")
    )
    postings = lookup_join(postings, multi_star_shingles, "shingle", "inner")
    postings = materialize(
        postings.select(
            "shingle", "entry", expr("entry.star != largest.star AS outsider")
        )
    )

    left, right = col("one"), col("other")
    index_side = postings.filter(
        _meets_jaccard_threshold(
            col("entry.remaining"), 2 * col("entry.size"), min_jaccard
        )
    )
    probe_side = postings.withColumn(
        "outsider", explode(array_distinct(array(lit(True), ~col("outsider"))))
    )
    joined = tiled_join(
        index_side.withColumnRenamed("entry", "one"),
        probe_side.withColumnRenamed("entry", "other"),
        ["shingle", "outsider"],
    )
    is_ordered_pair = (left["star"] != right["star"]) & (
        struct("one.size", "one.star") < struct("other.size", "other.star")
    )
    pairs = joined.filter(
        is_ordered_pair & _is_candidate_pair(left, right, min_jaccard)
    ).select("one.group", "one.star", "other.group", "other.star")
    pairs = replace_materialized(
        postings,
        pairs.toDF("one_group", "one_star", "other_group", "other_star").distinct(),
    )
    edges = _verify(_expand_group_pairs(pairs, members), profiles, min_jaccard)
    return replace_materialized(
        pairs, edges.select("one_star", "other_star").distinct()
    )


def _expand_group_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group ``pairs`` into set pairs. A tiled join spreads pairs of large groups across many tasks."""
    sets = members.select("group", "star", "set_id")
    left_keys, right_keys = (
        [f"{side}_group", f"{side}_star"] for side in ("one", "other")
    )
    left_expanded = lookup_join(
        pairs, sets.toDF(*left_keys, "one_id"), left_keys, "inner"
    )
    return tiled_join(
        left_expanded, sets.toDF(*right_keys, "other_id"), right_keys
    ).drop("one_group", "other_group")


def _assign_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its ``component_id``. A centre that belongs to another star connects the two stars."""
    star_edges = members.filter("set_id != star").select("set_id", "star")
    centre_edges = star_edges.join(
        star_edges.select(col("star").alias("set_id")).distinct(), "set_id", "left_semi"
    )
    star_components = connected_components(
        to_undirected_edges(centre_edges.union(edges), "set_id", "star")
    ).select("node", "component")
    set_roots = lookup_join(
        members.select("set_id", "star"), star_components.toDF("star", "root"), "star"
    )
    set_roots = set_roots.withColumn("root", coalesce("root", "star"))
    component_ids = set_roots.groupBy("root").agg(F.min("set_id").alias("component_id"))
    return lookup_join(set_roots, component_ids, "root", "inner").select(
        "set_id", "component_id"
    )
