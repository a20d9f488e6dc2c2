"""Detect conflicts of interest: reviews between collaborators, and collusion rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from fundtally.functions.ratings import CRITERIA, is_valid_rating
from fundtally.operators.graphs import (
    EDGE_COLUMNS,
    find_cyclic_components,
    compute_hop_distances,
    order_endpoints,
)
from fundtally.operators.joins import lookup_join, shuffle_lookup_join
from fundtally.operators.reviews import (
    PAIR_KEYS,
    compute_pair_scores,
    get_proposal_authors,
    with_peer_scores,
)
from fundtally.plans.network.collaboration import build_collaboration_edges
from fundtally.session import materialize, replace_materialized
from fundtally.sources.tables import Source, has_table, read_table

MAX_HOPS = 3
MIN_LIFT = 0.5
MIN_FAVOURS = 2
# Allowance for floating-point error when comparing a mean gap with its threshold.
FLOAT_TOLERANCE = 1e-9


def assessor_author_distance(
    spark: SparkSession, source: Source, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Flag reviews that may not be impartial because assessor and author are close in the collaboration graph."""
    assessments = read_table(spark, source, "assessments", "assessor_id")
    return find_close_assessors(
        assessments, read_table(spark, source, "ideas"), max_hops
    )


def find_close_assessors(
    assessments: DataFrame, ideas: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return proposal-assessor pairs whose assessor is within ``max_hops`` of the author. A self-review is 0 hops."""
    reviews = lookup_join(
        assessments.select(*PAIR_KEYS).dropna().distinct(),
        get_proposal_authors(ideas),
        "proposal_id",
        "inner",
    )
    pairs = materialize(reviews).withColumns(
        order_endpoints("assessor_id", "author_id")
    )
    distances = compute_hop_distances(
        pairs.select(*EDGE_COLUMNS).distinct(),
        build_collaboration_edges(ideas),
        max_hops,
    )
    return lookup_join(pairs, distances, EDGE_COLUMNS, "inner").drop(*EDGE_COLUMNS)


def review_ring_detection(
    spark: SparkSession,
    source: Source,
    min_gap: float = MIN_LIFT,
    min_favours: int = MIN_FAVOURS,
) -> DataFrame:
    """Detect rings of people who repeatedly give each other inflated scores.

    Reviews come from ``assessments`` and, if the source has it, from ``peer_reviews``.
    """
    return find_favour_rings(
        _read_all_reviews(spark, source),
        read_table(spark, source, "ideas"),
        min_gap,
        min_favours,
    )


def find_favour_rings(
    reviews: DataFrame,
    ideas: DataFrame,
    min_gap: float = MIN_LIFT,
    min_favours: int = MIN_FAVOURS,
) -> DataFrame:
    """Return one row per ring member, with the number of other members they ``favoured`` and their ``mean_gap``.

    A gap is an assessor's mean score for a proposal minus that of its other assessors, excluding its
    author. An assessor favours an author if they have at least ``min_favours`` gaps on that author's
    proposals, averaging at least ``min_gap``. A ring is a strongly connected component of the favour
    graph, with no limit on cycle length. Its ``ring_id`` is its lowest ``person_id``.
    """
    with_authors = shuffle_lookup_join(
        compute_pair_scores(reviews).dropna(),
        get_proposal_authors(ideas),
        "proposal_id",
        "inner",
    )
    scores = materialize(with_authors.filter(col("assessor_id") != col("author_id")))
    gap = col("score") - col("peer_score")
    edge_keys = (col("assessor_id").alias("source"), col("author_id").alias("target"))
    peer_scores = with_peer_scores(scores.hint("merge"))
    edges = peer_scores.groupBy(*edge_keys).agg(
        count(gap).alias("gaps"), F.sum(gap).alias("total")
    )
    is_favour = (col("gaps") >= min_favours) & (
        try_divide("total", "gaps") >= min_gap - FLOAT_TOLERANCE
    )
    favour_edges = replace_materialized(scores, edges.filter(is_favour))
    members = materialize(
        find_cyclic_components(favour_edges).toDF("source", "ring_id", "ring_size")
    )
    member_edges = shuffle_lookup_join(favour_edges, members, "source", "inner")
    internal_edges = shuffle_lookup_join(
        member_edges,
        members.withColumnRenamed("source", "target"),
        ["target", "ring_id"],
        "left_semi",
    )
    return internal_edges.groupBy(
        col("source").alias("person_id"), "ring_id", "ring_size"
    ).agg(
        count("*").alias("favoured"), (F.sum("total") / F.sum("gaps")).alias("mean_gap")
    )


def bias_adjusted_rings(
    spark: SparkSession,
    source: Source,
    min_lift: float = MIN_LIFT,
    min_favours: int = MIN_FAVOURS,
) -> DataFrame:
    """Detect review rings after correcting for assessor leniency, and score the evidence for each."""
    return detect_collusion_rings(
        _read_all_reviews(spark, source),
        read_table(spark, source, "ideas"),
        min_lift,
        min_favours,
    )


def _read_all_reviews(spark: SparkSession, source: Source) -> DataFrame:
    reviews = read_table(spark, source, "assessments", "assessor_id").select(
        *PAIR_KEYS, *CRITERIA
    )
    if has_table(spark, source, "peer_reviews"):
        reviews = reviews.union(
            read_table(spark, source, "peer_reviews").select(*PAIR_KEYS, *CRITERIA)
        )
    return reviews


def detect_collusion_rings(
    reviews: DataFrame,
    ideas: DataFrame,
    min_lift: float = MIN_LIFT,
    min_favours: int = MIN_FAVOURS,
) -> DataFrame:
    """Return one row per member of a suspected ring, with ring-level metrics.

    A score's lift is its excess over the proposal's impartial scores, with all scores corrected for
    assessor leniency. An assessor favours an author if their lift is positive on at least ``min_favours``
    of that author's proposals and averages at least ``min_lift`` over all those they scored. A ring is a
    strongly connected component of the favour graph: a pair, a clique, a star or a directed cycle of any
    length. One-off favours, unreciprocated favours and uniformly high scoring do not form a ring.

    Among thousands of assessors some rings arise by chance. ``z_score`` is the lift in standard errors,
    based on the spread between impartial assessors, and can be used to prioritise investigation.
    """
    scores = materialize(_flag_repeat_assessors(reviews, ideas, max(min_favours, 2)))
    impartial = with_peer_scores(scores.filter(~col("repeated")).hint("merge"))
    impartial = materialize(
        impartial.withColumn("gap", col("score") - col("peer_score"))
    )
    global_mean, gap_stddev = impartial.agg(avg("score"), stddev_pop("gap")).first()
    scores_with_lift = _with_lift(
        scores.filter("repeated") if min_favours > 1 else scores, impartial, global_mean
    )
    edges = materialize(
        scores_with_lift.groupBy(
            col("assessor_id").alias("source"), col("author_id").alias("target")
        ).agg(
            count("*").alias("reviews"),
            count_if(col("lift") > 0).alias("lifted"),
            zeroifnull(F.max("compared")).alias("compared"),
            *(
                F.sum(column).alias(column)
                for column in ("score", "outside_score", "lift")
            ),
        )
    )
    favour_edges = edges.filter(
        (col("lifted") >= min_favours) & (col("lift") >= min_lift * col("reviews"))
    )
    members = materialize(
        find_cyclic_components(favour_edges).toDF("person_id", "ring_id", "ring_size")
    )
    rings = _compute_ring_metrics(edges, members.drop("ring_size")).filter(
        col("lift") >= min_lift
    )
    standard_error = lit(gap_stddev) / sqrt("inside_reviews")
    flagged_members = shuffle_lookup_join(members, rings, "ring_id", "inner")
    return flagged_members.withColumn("z_score", try_divide("lift", standard_error))


def _compute_ring_metrics(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate metrics per ring. The lift that members also give non-members is subtracted from ``lift``."""
    member_edges = shuffle_lookup_join(
        edges, members.toDF("source", "ring_id"), "source", "inner"
    )
    edges_with_rings = shuffle_lookup_join(
        member_edges, members.toDF("target", "target_ring"), "target"
    )
    is_internal = col("ring_id").eqNullSafe(col("target_ring"))
    smoothed_lift = F.sum("lift") / (F.sum("reviews") + F.max("compared") + 1)
    external_lift = (
        edges_with_rings.filter(~is_internal)
        .groupBy("source")
        .agg(smoothed_lift.alias("generosity"))
    )
    mean_columns = {
        "inside_mean": "score",
        "outside_mean": "outside_score",
        "lift": "lift",
    }
    return (
        shuffle_lookup_join(
            edges_with_rings.filter(is_internal), external_lift, "source"
        )
        .withColumn("lift", col("lift") - col("reviews") * zeroifnull("generosity"))
        .groupBy("ring_id")
        .agg(
            F.sum("reviews").alias("inside_reviews"),
            *(
                (F.sum(column) / F.sum("reviews")).alias(name)
                for name, column in mean_columns.items()
            ),
        )
    )


def _flag_repeat_assessors(
    reviews: DataFrame, ideas: DataFrame, min_proposals: int
) -> DataFrame:
    """Drop self-reviews and flag scores whose assessor rated at least ``min_proposals`` proposals by that author."""
    cleaned = reviews.withColumns(
        {name: when(is_valid_rating(col(name)), col(name)) for name in CRITERIA}
    )
    with_authors = shuffle_lookup_join(
        compute_pair_scores(cleaned).dropna(),
        get_proposal_authors(ideas),
        "proposal_id",
        "inner",
    )
    scores = with_authors.filter(col("assessor_id") != col("author_id"))
    join_keys = ["assessor_id", "author_id"]
    repeat_pairs = (
        scores.groupBy(*join_keys)
        .agg((count("*") >= min_proposals).alias("repeated"))
        .filter("repeated")
    )
    return shuffle_lookup_join(scores, repeat_pairs, join_keys).fillna(
        {"repeated": False}
    )


def _with_lift(
    scores: DataFrame, impartial: DataFrame, global_mean: float | None
) -> DataFrame:
    """Add ``outside_score`` and ``lift``. Proposals with no impartial score fall back to ``global_mean``."""
    # Smooth with one extra zero gap so that a single outlier does not determine an assessor's leniency.
    leniency = impartial.groupBy("assessor_id").agg(
        (F.sum("gap") / (count("gap") + 1)).alias("leniency"),
        count("gap").alias("compared"),
    )
    corrected_score = col("score") - zeroifnull("leniency")
    baselines = (
        shuffle_lookup_join(impartial, leniency, "assessor_id")
        .groupBy("proposal_id")
        .agg(avg("score").alias("outside_score"), avg(corrected_score).alias("merit"))
    )
    joined = shuffle_lookup_join(
        shuffle_lookup_join(scores, baselines, "proposal_id"), leniency, "assessor_id"
    )
    filled = joined.withColumns(
        {name: coalesce(name, lit(global_mean)) for name in ("outside_score", "merit")}
    )
    return filled.withColumn("lift", corrected_score - col("merit"))
