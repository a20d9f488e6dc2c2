"""Column expressions for an idea's author and contributors."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, col, concat, lit


def contributor_ids() -> Column:
    """Return an idea's contributor ids, or an empty array if it has none."""
    return coalesce(col("contributors.id"), array())


def team_member_ids() -> Column:
    """Return an idea's distinct, non-null author and contributor ids, author first."""
    return array_except(concat(array("author_id"), contributor_ids()), array(lit(None)))
