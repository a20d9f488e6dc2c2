"""Connected components and PageRank on the graph of proposers and co-proposers, across all pages and stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, get, lit

from fundtally.functions.people import contributor_ids, team_member_ids
from fundtally.operators.graphs import (
    symmetrise_edges,
    connected_components,
    to_undirected_edges,
)
from fundtally.operators.propagation import bundled
from fundtally.session import materialize, replace_materialized
from fundtally.sources.tables import Source, read_table

DAMPING = 0.85
ITERATIONS = 20
CHECKPOINT_INTERVAL = 5


def collaboration_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Find clusters of people who are directly or indirectly connected through shared ideas."""
    return find_collaboration_clusters(read_table(spark, source, "ideas"))


def find_collaboration_clusters(ideas: DataFrame) -> DataFrame:
    """Return each person's cluster id (its lowest person id) and size. An isolated person is a cluster of size 1.

    Each idea's team is linked to a single anchor member, which gives the same components as linking all pairs.
    """
    teams = ideas.select(team_member_ids().alias("team")).withColumn(
        "anchor", get("team", 0)
    )
    members = teams.select("anchor", explode("team").alias("person_id"))
    clusters = connected_components(
        to_undirected_edges(members, "anchor", "person_id")
    ).withColumnRenamed("node", "person_id")
    return (
        members.select("person_id")
        .distinct()
        .join(clusters, "person_id", "left")
        .select(
            "person_id",
            coalesce("component", "person_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def participant_influence(
    spark: SparkSession, source: Source, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute PageRank for everyone with at least one collaborator, to identify the most central participants."""
    return page_rank(
        build_collaboration_edges(read_table(spark, source, "ideas")), iterations
    )


def build_collaboration_edges(ideas: DataFrame) -> DataFrame:
    """Build undirected edges between each idea's author and its contributors."""
    pairs = ideas.select(
        "author_id", explode(contributor_ids()).alias("contributor_id")
    )
    return to_undirected_edges(pairs, "author_id", "contributor_id")


def page_rank(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return each person's degree (``partners``) and PageRank (``influence``), iterating from uniform ranks."""
    # Ranks keep a mean of 1 while iterating, and are divided by the node count only at the end.
    with bundled(symmetrise_edges(materialize(edges))) as graph:
        ranks = checkpoint = materialize(graph.degrees().withColumn("rank", lit(1.0)))
        for remaining in reversed(range(iterations)):
            messages = graph.send(ranks, col("rank") / col("degree"))
            ranks = messages.select(
                "node", "degree", (1 - DAMPING + DAMPING * col("total")).alias("rank")
            )
            if remaining % CHECKPOINT_INTERVAL == 0:
                ranks = checkpoint = replace_materialized(checkpoint, ranks)
    return ranks.select("node", "degree", col("rank") / ranks.count()).toDF(
        "person_id", "partners", "influence"
    )
