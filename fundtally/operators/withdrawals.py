"""Filter and flag rows that belong to withdrawn proposals.

Joins are null-safe: a withdrawal with a null id matches exactly the rows with a null id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundtally.operators.joins import lookup_join


def drop_withdrawn(
    df: DataFrame, withdrawals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Drop the rows of withdrawn proposals, matching on ``proposal_id`` and any ``extra_keys``."""
    join_keys = [*extra_keys, "proposal_id"]
    return lookup_join(
        df,
        withdrawals.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
        match_nulls=True,
    )


def filter_withdrawn(df: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Keep only the rows of withdrawn proposals. Duplicate withdrawals do not duplicate rows."""
    return lookup_join(
        df,
        withdrawals.select("proposal_id").distinct(),
        "proposal_id",
        "left_semi",
        match_nulls=True,
    )


def flag_withdrawn(df: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Add a non-null boolean ``withdrawn`` column."""
    withdrawn_ids = (
        withdrawals.select("proposal_id").distinct().withColumn("withdrawn", lit(True))
    )
    return lookup_join(df, withdrawn_ids, "proposal_id", match_nulls=True).fillna(
        {"withdrawn": False}
    )
