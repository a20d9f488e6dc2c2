"""Join the score sheet to vote outcomes.

A vote's join key is ``internal_id``. Its own ``proposal_id`` is internal to the voting system and
is not used in joins. Null ids never match, and duplicate ids on either side fan out the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from fundtally.functions.votes import is_approved, is_funded, is_not_funded
from fundtally.operators.joins import lookup_join

COLLISION_SUFFIX = "_voting"


def join_votes(proposals: DataFrame, votes: DataFrame) -> DataFrame:
    """Left-join proposals to votes, returning one row per match and one per proposal without a vote.

    The vote's own id is renamed to ``chain_proposal_id``. Any other vote column whose name collides
    with a proposal column gets the suffix ``_voting``.
    """
    keyed_votes = votes.withColumnRenamed(
        "proposal_id", "chain_proposal_id"
    ).withColumnRenamed("internal_id", "proposal_id")
    proposal_columns = {column.lower() for column in proposals.columns} - {
        "proposal_id"
    }
    renamed_votes = keyed_votes.withColumnsRenamed(
        {
            c: c + COLLISION_SUFFIX
            for c in keyed_votes.columns
            if c.lower() in proposal_columns
        }
    )
    # Use an inner join plus an anti join, since AQE cannot split a left join that is skewed on the votes side.
    matched_df = lookup_join(
        proposals, renamed_votes, "proposal_id", "inner"
    ).withColumn("has_vote", lit(True))
    unmatched_df = lookup_join(
        proposals,
        keyed_votes.select("proposal_id").distinct(),
        "proposal_id",
        "left_anti",
    )
    return matched_df.unionByName(
        unmatched_df.withColumn("has_vote", lit(False)), allowMissingColumns=True
    )


def count_votes(votes: DataFrame) -> DataFrame:
    """Count the total (``voted``), ``approved`` and ``funded`` vote rows per ``proposal_id``.

    Using these counts as weights avoids the join fan-out for heavily duplicated ids.
    """
    return votes.groupBy(col("internal_id").alias("proposal_id")).agg(
        count("*").alias("voted"),
        count_if(is_approved()).alias("approved"),
        count_if(is_funded()).alias("funded"),
    )


def with_vote_counts(proposals: DataFrame, votes: DataFrame) -> DataFrame:
    """Add the counts from :func:`count_votes` to each proposal, dropping proposals without a vote."""
    return lookup_join(proposals, count_votes(votes), "proposal_id", "inner")


def get_funding_decisions(votes: DataFrame, key: str = "proposal_id") -> DataFrame:
    """Return one row per proposal with a funding decision. ``funded`` is true if any of its vote rows is funded."""
    decided_votes = votes.filter(is_funded() | is_not_funded())
    return decided_votes.groupBy(col("internal_id").alias(key)).agg(
        bool_or(is_funded()).alias("funded")
    )
