"""Fund-level metrics, with people and proposals deduplicated across challenges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    grouping,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fundtally.functions.amounts import ask
from fundtally.functions.people import team_member_ids
from fundtally.functions.ratings import CRITERIA
from fundtally.functions.stages import ASSESS_QA
from fundtally.operators.challenges import first_entry_per_title, join_fund_ids
from fundtally.operators.joins import lookup_join
from fundtally.operators.reviews import TOTAL_COLUMNS, aggregate_score_totals
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.session import materialize, get_shuffle_partitions
from fundtally.sources.tables import Source, read_table

TOP_REQUESTER_COUNT = 5
CAMPAIGNS_PER_TILE = 64


def fund_criteria_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up review counts and scores to the challenge, fund and overall levels for drill-down."""
    return roll_up_reviews(
        read_table(spark, source, "assessments", "assessor_id"),
        read_table(spark, source, "withdrawals"),
        read_table(spark, source, "challenge_map", "group_id"),
    )


def roll_up_reviews(
    assessments: DataFrame, withdrawals: DataFrame, challenge_map: DataFrame
) -> DataFrame:
    """Aggregate non-withdrawn reviews at three grains. Challenges without a fund are grouped under a null fund id.

    Proposal and assessor ids are unpivoted into one ``member`` column and deduplicated per
    challenge, which keeps both distinct counts exact. A challenge's members are then already distinct
    and can be counted map-side. Only the coarser grains shuffle them again, without the challenge title.
    """
    non_withdrawn = drop_withdrawn(assessments.dropna(subset="challenge"), withdrawals)
    member_structs = array(
        struct(lit(True).alias("is_proposal"), col("proposal_id").alias("member")),
        struct(lit(False).alias("is_proposal"), col("assessor_id").alias("member")),
    )
    member_keys = ["is_proposal", "member"]
    is_proposal = col("is_proposal")
    # Scores are aggregated from the proposal rows, so the assessor rows do not need them.
    ratings = {name: when(is_proposal, col(name)) for name in CRITERIA}
    per_challenge = aggregate_score_totals(
        non_withdrawn.select("*", inline(member_structs)).withColumns(ratings),
        "challenge",
        *member_keys,
    )

    grouping_sets = [
        ["is_proposal", "group_id", "challenge"],
        [*member_keys, "group_id"],
        member_keys,
    ]
    grain = (
        when(grouping("challenge") == 0, "challenge")
        .when(grouping("group_id") == 0, "fund")
        .otherwise("all")
    )
    member_count = when(grouping("challenge") == 0, count("member")).otherwise(
        least(count("member"), lit(1))
    )
    totals = (F.sum(when(is_proposal, col(name))).alias(name) for name in TOTAL_COLUMNS)
    per_grain = (
        lookup_join(
            per_challenge, first_entry_per_title(challenge_map, "group_id"), "challenge"
        )
        .groupingSets(grouping_sets, *member_keys, "group_id", "challenge")
        .agg(grain.alias("grain"), member_count.alias("members"), *totals)
    )
    grand_total_placeholder = assessments.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    return (
        per_grain.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy("grain", "group_id", "challenge")
        .agg(
            zeroifnull(F.sum("reviews")).alias("reviews"),
            zeroifnull(F.sum(when(is_proposal, col("members")))).alias(
                "proposal_count"
            ),
            zeroifnull(F.sum(when(~is_proposal, col("members")))).alias(
                "assessor_count"
            ),
            try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
        )
    )


def fund_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Count each fund's distinct participants, including how many are new, returning and retained."""
    return count_fund_participants(_read_fund_ideas(spark, source, "created_at"))


def count_fund_participants(ideas: DataFrame) -> DataFrame:
    """Return one row per ``group_id`` in ``ideas``. Fund chronology is by earliest idea, with undated funds last.

    A person is a newcomer in their first fund and is retained in all but their last, so a min
    and max per person avoid comparing funds pairwise.
    """
    # Keep ideas without people as a null person_id, since they still count toward the fund's start date.
    members = materialize(
        ideas.select(
            "group_id",
            "author_id",
            "created_at",
            explode_outer(team_member_ids()).alias("person_id"),
        )
        .groupBy("group_id", "person_id")
        .agg(
            bool_or(col("person_id") == col("author_id")).alias("proposes"),
            F.min("created_at").alias("since"),
        )
    )
    funds = members.groupBy("group_id").agg(
        F.min("since").alias("opened_at"),
        count_if("proposes").alias("proposers"),
        count("person_id").alias("participants"),
    )
    fund_order = struct(
        col("opened_at").isNull().alias("undated"), "opened_at", "group_id"
    )
    turnover = (
        lookup_join(members.dropna(subset="person_id"), funds, "group_id", "inner")
        .groupBy("person_id")
        .agg(
            array(F.min(fund_order)["group_id"], F.max(fund_order)["group_id"]).alias(
                "first_and_last"
            )
        )
        .select(posexplode("first_and_last").alias("end", "group_id"))
        .groupBy("group_id")
        .agg(
            count_if(col("end") == 0).alias("newcomers"),
            count_if(col("end") == 1).alias("leavers"),
        )
    )
    return (
        funds.join(turnover, "group_id", "left")
        .fillna(0)
        .withColumn("returners", col("participants") - col("newcomers"))
        .withColumn("retained", col("participants") - col("leavers"))
        .drop("leavers")
    )


def top_askers_by_fund(
    spark: SparkSession, source: Source, top: int = TOP_REQUESTER_COUNT
) -> DataFrame:
    """Report each fund's largest requesters and their share of the total amount requested."""
    return rank_requesters(
        _read_fund_ideas(spark, source).filter(col("stage_label") == ASSESS_QA), top
    )


def rank_requesters(ideas: DataFrame, top: int = TOP_REQUESTER_COUNT) -> DataFrame:
    """Return the ``top`` authors per ``group_id`` by the sum of their positive asks, breaking ties by lowest id."""
    amount = when(col("ask") > 0, col("ask").cast("decimal(38,0)"))
    author_totals = (
        ideas.dropna(subset="author_id")
        .withColumn("ask", ask(col("custom_fields")))
        .groupBy("group_id", "author_id")
        .agg(count(amount).alias("proposal_count"), F.sum(amount).alias("total_ask"))
        .filter(col("proposal_count") > 0)
    )
    fund_totals = author_totals.groupBy("group_id").agg(
        F.sum("total_ask").cast("double").alias("fund_ask")
    )
    # Spark pushes a constant rank limit below the shuffle, so a large fund is never fully sorted.
    rank_no = row_number().over(
        Window.partitionBy("group_id").orderBy(desc("total_ask"), "author_id")
    )
    top_authors = author_totals.withColumn("rank_no", rank_no).filter(
        col("rank_no") <= top
    )
    return top_authors.join(fund_totals, "group_id").select(
        "group_id",
        "rank_no",
        "author_id",
        "proposal_count",
        col("total_ask").try_cast("bigint"),
        (col("total_ask") / col("fund_ask")).alias("ask_share"),
    )


def campaign_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the participant overlap between pairs of campaigns in the same fund."""
    return measure_overlap(
        _read_fund_ideas(spark, source).filter(col("stage_label") == ASSESS_QA)
    )


def measure_overlap(ideas: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of participants for each pair of a fund's campaigns that share a person.

    Campaigns are joined on shared people, so only pairs that appear in the result are generated.
    To handle skew, a person's many campaigns are hashed into tiles, and tile pairs are distributed across tasks.
    """
    person_keys = ["group_id", "person_id"]
    members = ideas.select(
        "group_id", "campaign_id", explode(team_member_ids()).alias("person_id")
    ).distinct()
    campaign_sizes = members.groupBy("campaign_id").count()
    multi_campaign_people = (
        members.groupBy(*person_keys).count().filter(col("count") > 1)
    )
    tile_counts = multi_campaign_people.select(
        *person_keys, ceil(col("count") / CAMPAIGNS_PER_TILE).alias("tiles")
    )
    shared_members = lookup_join(members, tile_counts, person_keys, "inner")

    tiles = shared_members.groupBy(
        *person_keys, "tiles", pmod(xxhash64("campaign_id"), "tiles").alias("tile")
    ).agg(collect_list("campaign_id").alias("campaigns"))
    other_tiles = tiles.select(
        *person_keys, col("tile").alias("other_tile"), col("campaigns").alias("others")
    )
    tile_pairs = tiles.withColumn(
        "other_tile", explode(sequence("tile", col("tiles") - 1))
    )
    pairs = (
        lookup_join(tile_pairs, other_tiles, [*person_keys, "other_tile"], "inner")
        # Tiles are small until exploded, so without an explicit partition count AQE would coalesce them into one task.
        .repartition(
            get_shuffle_partitions(ideas.sparkSession),
            *person_keys,
            "tile",
            "other_tile",
        )
        .withColumn("one", explode("campaigns"))
        .withColumn("other", explode("others"))
        .filter((col("tile") < col("other_tile")) | (col("one") < col("other")))
        .withColumns(
            {
                "campaign_a": least("one", "other"),
                "campaign_b": greatest("one", "other"),
            }
        )
        .groupBy("campaign_a", "campaign_b", "group_id")
        .agg(count("*").alias("shared_people"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            campaign_sizes.toDF(f"campaign_{side}", f"size_{side}"),
            f"campaign_{side}",
        )
    union_size = col("size_a") + col("size_b") - col("shared_people")
    return pairs.withColumn("overlap_share", col("shared_people") / union_size).drop(
        "size_a", "size_b"
    )


def _read_fund_ideas(
    spark: SparkSession, source: Source, *also_required: str
) -> DataFrame:
    ideas = read_table(spark, source, "ideas", *also_required)
    return join_fund_ids(ideas, read_table(spark, source, "campaigns", "group_id"))
