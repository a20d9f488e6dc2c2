"""Near-duplicate search that finds one earlier similar line (a witness) for each line that has any.

A cluster of n similar lines has quadratically many pairs, but each line needs only one match. A line in a hot
bucket is therefore first compared only with the earliest line of each of its buckets. Unmatched lines then search
progressively more candidates, batch by batch, stopping at the first match in each batch. Only a line with no
match at all is compared with every candidate, so there are no false negatives.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fundtally.llm.edit_distance import banded_edit_distance
from fundtally.llm.jvm import call_java_udf, register_java_udfs
from fundtally.llm.segments import Segmentation
from fundtally.llm.sieves import prefilter_by_hash
from fundtally.operators.joins import lookup_join, tiled_join
from fundtally.session import (
    materialize,
    overridden,
    release,
    get_shuffle_partitions,
    replace_materialized,
)

# An edit changes the counts of these characters by at most two, which prunes most candidates cheaply.
COUNTED_CHARS = " etaoinshrdlcumwfgypbvkjxqz"
# Nine counts are packed per column, encoded so that consecutive counts differ by one bit (a Johnson counter).
# The encoding wraps around, which can only cause false positives.
COUNT_BITS = 7
CHAR_COUNT_COLUMNS = {
    f"counts_{start}": COUNTED_CHARS[start : start + 9]
    for start in range(0, len(COUNTED_CHARS), 9)
}
# A line is paired with every candidate in a bucket of up to this size. Larger buckets are treated as hot.
FEW = 32
# Growth factor, per round, of the number of lines in a bucket that a line is compared with.
WIDENING = 32
CHARACTERS_PER_PACK = 1 << 17
PAIR_KEY = ["line_id", "witness_id"]
MATCH_COLUMNS = ["line_id", "place", "witness", "distance"]
TILES_PER_TASK = 4
# Join tables co-partitioned by tile without another shuffle, even though the join has an additional key.
TILED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Codegen can fuse the filters and a join into a method too long for the JVM to compile. This makes Spark split it.
CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Otherwise Spark copies a prefilter to every scan on the other side of a join, and the driver holds all the copies.
NO_CONSTRAINT_PROPAGATION_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


def find_earlier_matches(
    lines: DataFrame,
    max_edits: int,
    min_length: int,
    edit_percent: int,
    to_release: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return each near-duplicate line's ``place``, an earlier match's place as ``witness``, and their ``distance``.

    ``lines`` has a unique ``line_id``, a unique ``line``, and the sort key ``place``. Lines match if their edit
    distance is at most ``max_edits``, or ``edit_percent`` of the longer line's length if that is greater. Lines
    shorter than ``min_length`` characters never match. An existing ``length`` column avoids recomputing lengths.
    The materialized tables in ``to_release`` are released as soon as ``lines`` has been read for the last time.
    """
    if not 0 <= edit_percent <= 50:
        raise ValueError("edit_percent must lie between 0 and 50.")
    segmentation = Segmentation(max_edits, edit_percent, max(min_length, max_edits + 1))
    length = F.col("length") if "length" in lines.columns else F.length("line")
    lines = lines.select("line_id", "place", "line", length.alias("length"))
    spark = lines.sparkSession
    register_java_udfs(spark)
    with overridden(spark, NO_CONSTRAINT_PROPAGATION_CONF | _get_hash_join_conf(spark)):
        bucket_dfs = segmentation.meetings(
            lines.filter(F.col("length") >= segmentation.shortest)
        )
        if not bucket_dfs:
            empty_df = lines.select(
                "place", F.col("place").alias("witness"), lit(0).alias("distance")
            ).limit(0)
            release(*to_release)
            return empty_df
        key = xxhash64("line_id").alias("key")
        keys = reduce(DataFrame.union, bucket_dfs).select(key).distinct()
        candidate_lines = prefilter_by_hash(
            lines.select("*", key), keys, "key", lines.count()
        )
        candidate_lines = materialize(_add_char_counts(candidate_lines.drop("key")))
        release(*to_release)
        # Use ``order`` as a surrogate for ``place``, since a single number is far cheaper to shuffle and compare.
        ordered = (
            candidate_lines.drop("line")
            .orderBy("place")
            .withColumn("order", monotonically_increasing_id())
        )
        ordered = materialize(ordered.select("line_id", "order", *CHAR_COUNT_COLUMNS))
        entries = _add_probe_rounds(bucket_dfs, ordered)

    max_distance = segmentation.edits(
        greatest(F.length("line_text"), F.length("witness_text"))
    )
    distance = banded_edit_distance(
        F.col("line_text"), F.col("witness_text"), max_distance
    )
    with overridden(
        spark, CODEGEN_LIMIT_CONF | TILED_JOIN_CONF | _get_hash_join_conf(spark)
    ):
        verified = _verify_in_rounds(entries, candidate_lines, segmentation, distance)
    closest = F.min(struct("distance", "witness")).alias("closest")
    matches = (
        reduce(DataFrame.union, verified)
        .dropna(subset="distance")
        .groupBy("place")
        .agg(closest)
    )
    matches = materialize(
        matches.select("place", "closest.witness", "closest.distance")
    )
    release(candidate_lines, ordered, entries, *verified)
    return matches


def _get_hash_join_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that let AQE use a shuffled hash join when all of one side's partitions fit the advisory size."""
    advisory_size = (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "64m"
    )
    return {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size}


def _add_char_counts(lines: DataFrame) -> DataFrame:
    counts = (
        call_java_udf("Text.Counts", "line", lit(chars), lit(COUNT_BITS))
        for chars in CHAR_COUNT_COLUMNS.values()
    )
    return lines.withColumns(dict(zip(CHAR_COUNT_COLUMNS, counts)))


def _char_count_distance() -> Column:
    return expr(
        " + ".join(f"bit_count({name} ^ other_{name})" for name in CHAR_COUNT_COLUMNS)
    )


def _add_probe_rounds(bucket_dfs: Sequence[DataFrame], lines: DataFrame) -> DataFrame:
    """Join bucket entries to their lines, adding the opposite side's ``size`` and the entry's probe order, ``turn``.

    The earliest line on each side of a bucket (segments and probes) has turn 0; the rest are assigned one by hash.
    ``size`` is 0 if the opposite side has no earlier line, and ``turn`` is null if it has no later one.
    The result is materialized, and ``bucket_dfs`` are released.
    """
    joined = lookup_join(
        reduce(DataFrame.unionByName, bucket_dfs), lines, "line_id", "inner"
    )
    order, indexed = F.col("order"), F.col("indexed")
    sides = (when(indexed == side, order) for side in (False, True))
    sides = (
        struct(
            count(col).alias("size"),
            F.min(col).alias("first"),
            F.max(col).alias("last"),
        )
        for col in sides
    )
    buckets = joined.groupBy("bucket").agg(*sides).toDF("bucket", "probes", "segments")
    buckets = materialize(buckets.filter("probes.size > 0"))
    this_side, other_side = (
        when(indexed == side, F.col("segments")).otherwise(F.col("probes"))
        for side in (True, False)
    )
    hashed_turn = 1 + floor(
        pmod(xxhash64(order), lit(2**40)) / 2**40 * (this_side["size"] - 1)
    )
    turn = when(
        order < other_side["last"],
        when(order == this_side["first"], 0).otherwise(hashed_turn),
    )
    size = when(order > other_side["first"], other_side["size"]).otherwise(0)
    annotated = lookup_join(joined, buckets, "bucket", "inner").withColumns(
        {"size": size, "turn": turn}
    )
    entries = replace_materialized(
        buckets,
        annotated.filter("size > 0 OR turn IS NOT NULL").drop("probes", "segments"),
    )
    release(*bucket_dfs)
    return entries


def _verify_in_rounds(
    entries: DataFrame, lines: DataFrame, cutting: Segmentation, distance: Column
) -> list[DataFrame]:
    """Return materialized tables of verified pairs. Every line with a match has at least one non-null ``distance``."""
    last_turn = entries.agg(zeroifnull(F.max("turn"))).first()[0]
    size, turn = F.col("size"), F.col("turn")
    small_bucket_pairs = _find_candidate_pairs(
        entries.filter(size.between(1, FEW)),
        entries.filter(turn < FEW),
        cutting,
        crowded=False,
    )
    earliest_pairs = _find_candidate_pairs(
        entries.filter(size > FEW), entries.filter(turn == 0), cutting, crowded=False
    )
    best_pairs = earliest_pairs.groupBy("line_id").agg(min_by("witness_id", "changes"))
    verified = [
        materialize(
            _verify(
                small_bucket_pairs.select(*PAIR_KEY).union(best_pairs).distinct(),
                lines,
                distance,
            )
        )
    ]
    start, end = 0, WIDENING * FEW
    while start <= last_turn:
        matched_ids = (
            reduce(DataFrame.union, verified)
            .dropna(subset="distance")
            .select("line_id")
        )
        unmatched = materialize(
            lookup_join(
                entries.filter(size > max(start, FEW)),
                matched_ids,
                "line_id",
                "left_anti",
            )
        )
        if not unmatched.isEmpty():
            verified.append(
                _search_hot_buckets(
                    unmatched,
                    entries.filter(turn.between(start, end - 1)),
                    lines,
                    cutting,
                )
            )
        release(unmatched)
        start, end = end, WIDENING * end
    return verified


def _search_hot_buckets(
    seekers: DataFrame, partners: DataFrame, lines: DataFrame, cutting: Segmentation
) -> DataFrame:
    """Materialize the first match of each query line (``seekers``) in every batch of its candidates (``partners``).

    Both sides are grouped into batches of bounded size, and each pair of batches in a bucket is joined in its own tile.
    """
    keys = ["bucket", "indexed"]
    is_query = F.col("seeking")
    length = F.col("length")
    batch_counts = seekers.groupBy(*keys).agg(
        ceil(F.sum(length) / CHARACTERS_PER_PACK).alias("packs")
    )
    partners = partners.withColumns(
        {"indexed": ~F.col("indexed"), "seeking": lit(False)}
    )
    members = lookup_join(
        seekers.withColumn("seeking", lit(True)).unionByName(partners),
        batch_counts,
        keys,
        "inner",
    )
    members = lookup_join(
        members, lines.select("line_id", "line", "place"), "line_id", "inner"
    )
    candidate_batch_id = floor(F.col("turn") * length / CHARACTERS_PER_PACK)
    batch_id = (
        when(is_query, pmod(xxhash64("line_id"), F.col("packs")))
        .otherwise(candidate_batch_id)
        .alias("pack")
    )
    member = struct(
        "line",
        "order",
        cutting.edits(length),
        struct(*CHAR_COUNT_COLUMNS),
        "line_id",
        "place",
    )
    batches = materialize(
        members.groupBy(*keys, is_query, batch_id).agg(
            collect_list(member).alias("members")
        )
    )

    def to_match_struct(hit: Column) -> Column:
        query = F.col("seekers")[hit["seeker"]]
        candidate = F.col("partners")[hit["partner"]]
        return struct(
            query["line_id"],
            query["place"],
            candidate["place"].alias("witness"),
            hit["distance"],
        )

    sides = {"seekers": is_query, "partners": ~is_query}
    sides = (
        batches.filter(side).select(*keys, F.col("members").alias(name))
        for name, side in sides.items()
    )
    hits = transform(
        call_java_udf("Crowd", struct("seekers", "partners", "indexed")),
        to_match_struct,
    )
    matches = tiled_join(*sides, keys, rows_per_tile=1).select(inline(hits))
    return replace_materialized(batches, matches.toDF(*MATCH_COLUMNS))


def _find_candidate_pairs(
    seekers: DataFrame, partners: DataFrame, cutting: Segmentation, crowded: bool
) -> DataFrame:
    """Pair each line in ``seekers`` with earlier ``partners`` in its bucket, pruning by length and character counts."""
    keys = ["bucket", "indexed"]
    line_cols = ["line_id", "order", "length", *CHAR_COUNT_COLUMNS]
    partners = partners.select("bucket", ~F.col("indexed"), *line_cols).toDF(
        *keys, *(f"other_{name}" for name in line_cols)
    )
    seekers = seekers.select(*keys, *line_cols)
    joined = (
        tiled_join(seekers, partners, keys)
        if crowded
        else lookup_join(seekers, partners, keys, "inner")
    )

    # The gap is the length of the line that has the indexed segment minus that of the probed line.
    length_diff = expr("length - other_length")
    max_edits = cutting.edits(greatest("length", "other_length"))
    gap = when(F.col("indexed"), length_diff).otherwise(-length_diff)
    count_distance = _char_count_distance()
    # A substitution changes the counts by at most two, and each deletion that makes up the gap by at most one.
    candidates = joined.filter(
        (F.col("other_order") < F.col("order"))
        & (gap >= 0)
        & (count_distance + gap <= 2 * max_edits)
    )
    return candidates.select("line_id", "other_line_id", count_distance + gap).toDF(
        *PAIR_KEY, "changes"
    )


def _verify(pairs: DataFrame, lines: DataFrame, distance: Column) -> DataFrame:
    """Compute the ``distance`` of ``pairs`` in a grid of tiles, shuffling each text once per tile, not once per pair."""
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    grid_size = math.isqrt(TILES_PER_TASK * num_partitions)
    row, column = (pmod(xxhash64(id_col), lit(grid_size)) for id_col in PAIR_KEY)
    pairs = pairs.select(*PAIR_KEY, (row * grid_size + column).alias("tile"))
    tile_line_ids = pairs.select(
        "tile", explode(array(*PAIR_KEY)).alias("line_id")
    ).distinct()
    texts = lookup_join(tile_line_ids, lines, "line_id", "inner").select(
        "tile", "line_id", "line", "place"
    )
    pairs, texts = (df.repartition(num_partitions, "tile") for df in (pairs, texts))
    for prefix in ("witness", "line"):
        pairs = pairs.join(
            texts.toDF("tile", f"{prefix}_id", f"{prefix}_text", f"{prefix}_place"),
            ["tile", f"{prefix}_id"],
        )
    distances = pairs.select("line_id", "line_place", "witness_place", distance)
    return distances.toDF(*MATCH_COLUMNS)
