"""Connected components, cycle detection and bounded shortest paths for graphs with high-degree nodes.

An undirected edge is a row of ``low`` and ``high``, the smaller and larger of its two node ids.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from fundtally.operators.joins import lookup_join, shuffle_lookup_join, tiled_join
from fundtally.session import materialize, release, replace_materialized

EDGE_COLUMNS = ("low", "high")


def order_endpoints(src: Column | str, dst: Column | str) -> dict[str, Column]:
    """Return the ``low`` and ``high`` endpoints for a pair of non-null ids."""
    return {"low": least(src, dst), "high": greatest(src, dst)}


def to_undirected_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return the distinct undirected edges between columns ``src`` and ``dst``, dropping nulls and self-loops."""
    return (
        pairs.filter(col(src) != col(dst))
        .withColumns(order_endpoints(src, dst))
        .select(*EDGE_COLUMNS)
        .distinct()
    )


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two rows of ``node`` and ``neighbour``, one per direction."""
    directions = array(
        struct("low", "high"),
        struct(col("high").alias("low"), col("low").alias("high")),
    )
    return edges.select(inline(directions).alias("node", "neighbour"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component`` (the smallest member id) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis"). Each node takes two hops, each time to the neighbour with the minimum hash, and merges
    into whichever of the two has the lower hash. A star contracts in one iteration and any graph
    shrinks by a constant factor per iteration, so even a path needs only O(log n) iterations.
    """
    mappings = []
    edges = materialize(edges)
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_pick_representatives(edges, seed=len(mappings))))
        edges = replace_materialized(edges, _contract_edges(edges, mappings[-1]))

    representatives = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        roots = representatives.toDF("leader", "final")
        representatives = lookup_join(mapping, roots, "leader").select(
            "node", coalesce("final", "leader").alias("leader")
        )
    representatives = materialize(representatives)
    release(edges, *mappings)
    components = representatives.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(representatives, components, "leader", "inner").drop("leader")


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def seeded_hash(column: str) -> Column:
        return xxhash64(lit(seed), column)

    first_hops = (
        symmetrise_edges(edges)
        .groupBy("node")
        .agg(min_by("neighbour", seeded_hash("neighbour")).alias("first"))
    )
    two_hop_paths = lookup_join(
        first_hops, first_hops.toDF("first", "second"), "first", match_nulls=True
    )
    representative = when(
        seeded_hash("first") < seeded_hash("second"), col("first")
    ).otherwise(col("second"))
    return two_hop_paths.select("node", representative.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in EDGE_COLUMNS:
        edges = lookup_join(
            edges,
            representatives.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            "inner",
        )
    return to_undirected_edges(edges.drop(*EDGE_COLUMNS), "low_leader", "high_leader")


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle of the directed ``edges``, with its ``component`` and the component's ``size``.

    ``edges`` has the columns ``source`` and ``target``. Each component is strongly connected and is
    identified by its smallest id. Its nodes share the same minimum hash reachable forwards
    (``ahead``) and backwards (``behind``). When the two are equal, that hash identifies a component.
    Remaining edges go into the next iteration if their endpoints have the same pair of hashes.
    """
    results, edges = [], materialize(
        edges.filter("source != target").select("source", "target").distinct()
    )
    while not results or not edges.isEmpty():
        labels = _min_reachable_hashes(edges, seed=len(results))
        results.append(labels.filter("ahead = behind").select("node", "ahead"))
        sources, targets = (
            labels.filter("ahead != behind").withColumnRenamed("node", endpoint)
            for endpoint in edges.columns
        )
        labelled_edges = shuffle_lookup_join(edges, sources, "source", "inner")
        same_label_edges = shuffle_lookup_join(
            labelled_edges, targets, targets.columns, "left_semi"
        )
        edges = replace_materialized(edges, same_label_edges.select(*edges.columns))
    release(edges)
    members = reduce(DataFrame.union, results)
    components = members.groupBy("ahead").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return shuffle_lookup_join(
        members, components.filter("size > 1"), "ahead", "inner"
    ).drop("ahead")


def _min_reachable_hashes(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with the minimum hash reachable forwards (``ahead``) and backwards (``behind``).

    The node's own hash is included. Besides its neighbours, each node reads from a ``far`` node whose
    distance doubles every iteration (pointer jumping), so a long cycle needs only O(log n) iterations.
    """
    adjacency = edges.select(lit(True), "source", "target").union(
        edges.select(lit(False), "target", "source")
    )
    adjacency = adjacency.toDF("forward", "node", "asked")
    endpoints = adjacency.union(adjacency.select("forward", "asked", lit(None)))
    state = endpoints.groupBy("forward", "node").agg(
        coalesce(F.min("asked"), "node").alias("far")
    )
    state = materialize(
        state.withColumns({"lowest": xxhash64(lit(seed), "node"), "fell": lit(True)})
    )
    while not state.filter("fell").isEmpty():
        self_and_far = state.select(
            "forward", "node", posexplode(array("node", "far")).alias("is_far", "asked")
        )
        state_lookup = state.select(
            "forward", col("node").alias("asked"), "far", "lowest"
        )
        requests = adjacency.unionByName(self_and_far, allowMissingColumns=True)
        messages = shuffle_lookup_join(
            requests, state_lookup, ["forward", "asked"], "inner"
        )
        next_state = messages.groupBy("forward", "node").agg(
            F.max(when(col("is_far") == 1, col("far"))).alias("far"),
            F.min("lowest").alias("lowest"),
            (
                F.min("lowest")
                < F.max(when(col("asked") == col("node"), col("lowest")))
            ).alias("fell"),
        )
        state = replace_materialized(state, next_state)
    forward_min, backward_min = (
        F.max(when(col("forward") == is_forward, col("lowest")))
        for is_forward in (True, False)
    )
    return replace_materialized(
        state,
        state.groupBy("node").agg(
            forward_min.alias("ahead"), backward_min.alias("behind")
        ),
    )


def compute_hop_distances(
    pairs: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return the shortest distance in ``hops`` for the distinct ``pairs`` (``low``, ``high``) within ``max_hops``.

    Two nodes are n hops apart if a neighbour of one is n - 1 hops from the other. The search advances
    one hop at a time, only for unresolved pairs, and always from the lower-degree endpoint. A hub is
    therefore only expanded to reach an even larger hub, and that work is spread over many tasks.
    """
    edges = materialize(edges)
    degrees = materialize(symmetrise_edges(edges).groupBy("node").count())
    results = [pairs.filter(col("low") == col("high")).withColumn("hops", lit(0))]
    candidates = frontier = materialize(
        pairs.filter("low != high").select(
            struct(*EDGE_COLUMNS).alias("asked"), *EDGE_COLUMNS
        )
    )
    for hops in range(1, max_hops + 1):
        resolved = materialize(
            lookup_join(candidates, edges, EDGE_COLUMNS, "left_semi")
            .select("asked")
            .distinct()
        )
        results.append(resolved.select("asked.*", lit(hops).alias("hops")))
        if hops < max_hops:
            frontier = replace_materialized(
                frontier,
                _orient_by_degree(
                    lookup_join(frontier, resolved, "asked", "left_anti"), degrees
                ),
            )
            expanded = tiled_join(frontier, symmetrise_edges(edges), ["node"])
            candidates = expanded.withColumns(
                order_endpoints("neighbour", "goal")
            ).select("asked", *EDGE_COLUMNS)
        # The last hop has the most candidates, so they are checked without being materialised.
        if hops + 1 < max_hops:
            candidates = frontier = replace_materialized(
                frontier, candidates.distinct()
            )
    release(edges, degrees, frontier)
    return reduce(DataFrame.unionByName, results)


def _orient_by_degree(frontier: DataFrame, degrees: DataFrame) -> DataFrame:
    for endpoint in EDGE_COLUMNS:
        frontier = lookup_join(
            frontier, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint, "inner"
        )
    expand_from_low = col("low_degree") <= col("high_degree")
    return frontier.select(
        "asked",
        when(expand_from_low, col("low")).otherwise(col("high")).alias("node"),
        when(expand_from_low, col("high")).otherwise(col("low")).alias("goal"),
    )
