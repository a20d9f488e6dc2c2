"""Who takes part in a campaign, and in which role.

A proposer authored one of the ideas. A co-proposer contributed to an idea while having authored
neither it nor an earlier one, so someone who contributes first and authors later is both. That
depends on list order, but only through each person's first position in either role, and a minimum
can be aggregated on the map side and merged across batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    shiftleft,
    when,
)

from fundtally.functions.people import contributor_ids, team_member_ids

PARTICIPANT_KEYS = ("campaign_id", "person_id")


def aggregate_participation(ideas: DataFrame) -> DataFrame:
    """One row per campaign and person: on how many ideas, and from where on, they hold either role."""
    # Pages and slots are 32-bit, so one 64-bit number orders them and keeps the aggregate hash-based.
    position = shiftleft(col("page").cast("bigint"), 32) + col("slot")
    # Set before the explode, so that a long list of contributors is searched once and not once per person.
    per_idea = {
        "position": position,
        "author_contributes": array_contains(contributor_ids(), col("author_id")),
    }
    people = ideas.withColumns(per_idea).withColumn(
        "person_id", explode(team_member_ids())
    )
    authors = col("person_id").eqNullSafe(col("author_id"))
    contributes = ~authors | col("author_contributes")
    return people.groupBy(*PARTICIPANT_KEYS).agg(
        count_if(authors).alias("authored"),
        count_if(contributes).alias("contributed"),
        F.min(when(authors, col("position"))).alias("first_authored"),
        F.min(when(contributes, col("position"))).alias("first_contributed"),
    )


def is_proposer() -> Column:
    """Whether an :func:`involvement` row is that of a proposer."""
    return col("first_authored").isNotNull()


def is_coproposer() -> Column:
    """Whether an :func:`involvement` row is that of a co-proposer."""
    contributed = col("first_contributed")
    return coalesce(contributed < col("first_authored"), contributed.isNotNull())


def count_participants_by_role(people: DataFrame) -> DataFrame:
    """The ``proposers``, ``coproposers`` and ``participants`` of each campaign in :func:`involvement` rows."""
    return people.groupBy("campaign_id").agg(
        count_if(is_proposer()).alias("proposers"),
        count_if(is_coproposer()).alias("coproposers"),
        count("*").alias("participants"),
    )
