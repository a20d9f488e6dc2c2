"""Iterative message passing along graph edges, for algorithms such as PageRank and alternating optimisation."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from fundtally.operators.joins import lookup_join
from fundtally.session import cached

EDGES_PER_BUNDLE = 1_000


@dataclass(frozen=True)
class EdgeBundles:
    """Directed edges grouped by source ``node`` into adjacency lists (bundles) of about :data:`EDGES_PER_BUNDLE`.

    Bundles stay partitioned and sorted on the executors, so each iteration shuffles one value per bundle and the
    partially aggregated messages, but never the edges. A high-degree node's bundles are spread over many tasks.
    """

    rows: DataFrame

    def send(self, node_values: DataFrame, message: Column) -> DataFrame:
        """Evaluate ``message`` on every edge and return the sum (``total``) and count (``degree``) per target ``node``.

        ``node_values`` must have one row per source ``node``, with its ``degree`` and any non-edge
        columns that ``message`` references.
        """
        replicated_values = node_values.withColumn(
            "bundle", explode(sequence(lit(0), _bundle_count() - 1))
        )
        edges = self.rows.join(replicated_values, ["node", "bundle"]).select(
            "*", inline("edges")
        )
        return edges.groupBy(col("neighbour").alias("node")).agg(
            F.sum(message).alias("total"), count("*").alias("degree")
        )

    def degrees(self) -> DataFrame:
        """Return the out-degree (``degree``) of each source ``node``."""
        return self.rows.groupBy("node").agg(F.sum(array_size("edges")).alias("degree"))


@contextmanager
def bundled(edges: DataFrame) -> Iterator[EdgeBundles]:
    """Bundle ``edges`` (``node``, ``neighbour`` and any extra columns) and cache them for the ``with`` block."""
    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    hubs = degrees.filter(col("degree") > EDGES_PER_BUNDLE)
    bundle_id = zeroifnull(pmod(xxhash64("neighbour"), _bundle_count()))
    edge_struct = struct(*(column for column in edges.columns if column != "node"))
    salted_edges = lookup_join(edges, hubs, "node").withColumn("bundle", bundle_id)
    bundles = salted_edges.groupBy("node", "bundle").agg(
        collect_list(edge_struct).alias("edges")
    )
    with cached(bundles.sortWithinPartitions("node", "bundle")) as cached_bundles:
        yield EdgeBundles(cached_bundles)


def _bundle_count() -> Column:
    return ceil(col("degree") / EDGES_PER_BUNDLE)
