"""Group near-duplicate embeddings using an inverted multi-index.

Exact duplicates are collapsed first. Each distinct vector is then assigned to one index cell and probes
its nearest cells, where it is compared exactly with the vectors indexed there. Comparisons run in tiles
of bounded size, so a skewed cell is spread over many tasks, and a tile emits one row per matched vector
rather than one per edge. Edges within dense clusters (:mod:`fundtally.llm.crowds`), whose members are
guaranteed to match, are counted without pairwise comparison.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fundtally.llm.crowds import NO_CLUSTER, Crowds
from fundtally.llm.multi_index import MultiIndex
from fundtally.llm.vectors import is_finite, to_matrix, normalise_rows
from fundtally.llm.workers import prepare_workers, to_list_array
from fundtally.operators.graphs import connected_components, to_undirected_edges
from fundtally.operators.joins import lookup_join
from fundtally.session import materialize, release, get_shuffle_partitions

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.98
MAX_SAMPLE_SIZE = 20_000
# The index is sized so that each cell holds about this many vectors from the largest block.
ROWS_PER_CELL = 16
TILE_ROWS = 2_048
# Adjacent cells of a block form a shard. A vector is sent to a shard once, however many of its cells it probes.
SHARDS_PER_TILE = 4
FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]
SHARD_KEY = ["block", "shard"]
CROWD = ["block", "crowd"]
TILE_SIDES = ("resident", "visitor")


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: Sequence[str] = (),
    target_recall: float = TARGET_RECALL,
    max_sample_size: int = MAX_SAMPLE_SIZE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` (the lowest id in its connected component) and ``kept``.

    Two rows match if they agree on the ``within`` columns and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. There are no false positives. The index is fitted on at
    most ``max_sample_size`` vectors, sampled by id hash, to achieve ``target_recall`` for pairs exactly at
    the threshold. Recall is higher for closer pairs, and exact duplicates are always found.

    A vector that is null, empty or zero, or contains a null or non-finite element, never matches, and
    neither does a row with a null in ``within``. Vectors of different lengths do not match. Rows with a
    null id are dropped, and duplicate ids keep the maximum vector. Other columns are ignored,
    and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError(
            "The threshold and the target recall must be above 0 and at most 1."
        )
    vectors = _prepare_vectors(embeddings, within)
    by_fingerprint = vectors.dropna(subset="block").groupBy(
        "block", *FINGERPRINT_COLUMNS
    )
    distinct_vectors = materialize(
        by_fingerprint.agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    blocks = materialize(
        distinct_vectors.groupBy("block")
        .agg(count("*").alias("block_size"))
        .filter("block_size > 1")
    )
    candidates = lookup_join(
        distinct_vectors.drop(*FINGERPRINT_COLUMNS), blocks, "block", "inner"
    )
    n_cells = blocks.agg(zeroifnull(F.max("block_size"))).first()[0] // ROWS_PER_CELL
    sample = _sample_unit_vectors(distinct_vectors, max_sample_size)
    clusters = Crowds.find(sample, threshold)
    index = MultiIndex.fit(clusters.thin(sample), n_cells, threshold, target_recall)
    routed = materialize(
        _assign_cells(candidates, index, clusters, max(tile_rows // SHARDS_PER_TILE, 1))
    )
    matches = materialize(
        _compare_within_tiles(_assign_tiles(routed, tile_rows), threshold).unionByName(
            _count_intra_cluster_edges(routed)
        )
    )

    components = connected_components(
        to_undirected_edges(matches, "node", "root")
    ).select("node", "component")
    node_stats = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node", "left")
    )
    fingerprint_stats = distinct_vectors.join(node_stats, "node", "left").select(
        *FINGERPRINT_COLUMNS,
        (col("copies") - 1 + zeroifnull("links")).alias("links"),
        coalesce("component", "node").alias("component"),
    )
    component = coalesce("component", "vec_id")
    result = lookup_join(
        vectors.select("vec_id", *FINGERPRINT_COLUMNS),
        fingerprint_stats,
        FINGERPRINT_COLUMNS,
    ).select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        (col("vec_id") == component).alias("kept"),
    )
    result = materialize(result)
    release(distinct_vectors, blocks, routed, matches)
    return result


def _prepare_vectors(embeddings: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return each ``vec_id`` with its ``vector`` and, if valid, its blocking key ``block`` and a fingerprint of both."""
    vector = col("embedding")
    is_valid = is_finite(vector) & ((array_min(vector) != 0) | (array_max(vector) != 0))
    for column in within:
        is_valid &= col(column).isNotNull()
    block = when(is_valid, xxhash64(*within, array_size(vector)))
    rows = embeddings.select(col("vec_id").cast("long"), block, vector).toDF(
        "vec_id", "block", "vector"
    )
    rows = rows.dropna(subset="vec_id")
    if not rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        rows = (
            rows.groupBy("vec_id")
            .agg(F.max(struct("vector", "block")).alias("row"))
            .select("vec_id", "row.*")
        )
    hashes = {
        name: xxhash64(lit(name), "block", "vector") for name in FINGERPRINT_COLUMNS
    }
    return rows.withColumns(
        {name: when(col("block").isNotNull(), value) for name, value in hashes.items()}
    )


def _sample_unit_vectors(distinct_vectors: DataFrame, limit: int) -> np.ndarray:
    """Sample up to ``limit`` unit vectors at the most common dimension. Sampling by id avoids shuffling other vectors."""
    sampled_ids = distinct_vectors.select("node").orderBy(xxhash64("node")).limit(limit)
    sample = (
        distinct_vectors.join(broadcast(sampled_ids), "node")
        .select(xxhash64("node").alias("draw"), "vector")
        .toArrow()
    )
    if not sample:
        return np.ones((1, 1))
    vectors = sample.sort_by("draw")["vector"]
    return normalise_rows(
        to_matrix(vectors, pc.mode(pc.list_value_length(vectors))[0]["mode"].as_py())
    )


def _assign_cells(
    vectors: DataFrame, index: MultiIndex, clusters: Crowds, shard_rows: int
) -> DataFrame:
    """Add each vector's cluster (``crowd``), nearest cell (``home``) and probed ``cells`` by ``shard`` (``stops``).

    A vector probes only its own and higher-numbered cells, so no pair is compared twice.
    """
    prepare_workers(vectors.sparkSession)

    def compute_chunk_probes(embeddings: pa.Array, block_sizes: np.ndarray) -> pa.Array:
        nearest_cells = index.nearest_cells(
            normalise_rows(to_matrix(embeddings, index.width))
        )
        sorted_cells = np.sort(nearest_cells, axis=1)
        rows, columns = np.nonzero(sorted_cells >= nearest_cells[:, :1])
        cells = sorted_cells[rows, columns]
        shards = cells * -(-block_sizes[rows] // shard_rows) // index.cells
        group_starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1)
        )
        cell_lists = to_list_array(cells, np.append(group_starts, len(cells)))
        probes = pa.StructArray.from_arrays(
            [pa.array(shards[group_starts]), cell_lists], ["shard", "cells"]
        )
        return to_list_array(
            probes, rows[group_starts].searchsorted(np.arange(len(embeddings) + 1))
        )

    def compute_probes(embeddings: pa.Array, block_sizes: pa.Array) -> pa.Array:
        chunks = (
            slice(start, start + TILE_ROWS)
            for start in range(0, len(embeddings), TILE_ROWS)
        )
        return pa.concat_arrays(
            [
                compute_chunk_probes(embeddings[chunk], block_sizes[chunk].to_numpy())
                for chunk in chunks
            ]
        )

    def assign_clusters(embeddings: pa.Array) -> pa.Array:
        has_index_width = pc.list_value_length(embeddings).to_numpy() == index.width
        return pa.array(
            np.where(
                has_index_width,
                clusters.of(normalise_rows(to_matrix(embeddings, index.width))),
                NO_CLUSTER,
            )
        )

    probes_udf = arrow_udf(
        compute_probes, "array<struct<shard: long, cells: array<long>>>"
    )
    cluster_udf = arrow_udf(assign_clusters, "long")
    routed = vectors.withColumns(
        {"stops": probes_udf("vector", "block_size"), "crowd": cluster_udf("vector")}
    )
    return routed.withColumn("home", col("stops")[0]["cells"][0]).drop("block_size")


def _assign_tiles(routed: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per vector and tile, flagged as indexed side (``resident``), query side (``visitor``) or both.

    A shard's vectors are hashed into bands, and each tile pairs one band's indexed vectors with one band's queries.
    The last bands are reserved for the shard's largest cluster and are paired only with bands outside it.
    """
    probes = routed.select("*", posexplode("stops").alias("place", "stop")).select(
        "*", "stop.*"
    )
    probes = lookup_join(
        probes.drop("stops", "stop"), _compute_shard_bands(probes, tile_rows), SHARD_KEY
    ).fillna({"bands": 1, "open_bands": 1})
    in_largest_cluster = col("crowd") == col("largest")
    node_hash = xxhash64("node")
    open_bands = col("open_bands")
    band = when(
        in_largest_cluster, open_bands + pmod(node_hash, col("bands") - open_bands)
    ).otherwise(pmod(node_hash, open_bands))
    n_paired_bands = when(in_largest_cluster, open_bands).otherwise(col("bands"))
    probes = (
        probes.withColumns({"band": band, "met": n_paired_bands})
        .filter("met > 0")
        .drop("largest", "open_bands")
    )
    own_band = col("band")
    is_home_shard = col("place") == 0
    paired_bands = expr("sequence(0, met - 1)")
    query_tiles = transform(
        paired_bands, lambda indexed_band: indexed_band * col("bands") + own_band
    )
    indexed_tiles = transform(
        paired_bands, lambda query_band: own_band * col("bands") + query_band
    )
    tiles = probes.withColumn(
        "tile",
        explode(
            when(is_home_shard, array_union(query_tiles, indexed_tiles)).otherwise(
                query_tiles
            )
        ),
    )
    side_flags = (
        is_home_shard & (expr("tile DIV bands") == own_band),
        col("tile") % col("bands") == own_band,
    )
    return tiles.withColumns(dict(zip(TILE_SIDES, side_flags))).drop(
        "place", "bands", "band", "met"
    )


def _compute_shard_bands(probes: DataFrame, tile_rows: int) -> DataFrame:
    """For each shard larger than a tile, return its ``bands``, ``largest`` cluster and ``open_bands`` for all other rows."""
    largest_cluster = F.max(
        when(col("crowd") != NO_CLUSTER, struct("count", "crowd"))
    ).alias("largest")
    shards = (
        probes.groupBy(*SHARD_KEY, "crowd")
        .count()
        .groupBy(*SHARD_KEY)
        .agg(F.sum("count").alias("stops"), largest_cluster)
    )
    largest_cluster_size = zeroifnull("largest.count")
    open_bands = ceil((col("stops") - largest_cluster_size) / tile_rows)
    return shards.filter(col("stops") > tile_rows).select(
        *SHARD_KEY,
        (open_bands + ceil(largest_cluster_size / tile_rows)).alias("bands"),
        col("largest.crowd").alias("largest"),
        open_bands.alias("open_bands"),
    )


def _count_intra_cluster_edges(routed: DataFrame) -> DataFrame:
    """Count each clustered ``node``'s edges (``links``) within its cluster and block, with the lowest member as ``root``."""
    members = routed.filter(col("crowd") != NO_CLUSTER).select(*CROWD, "node", "copies")
    totals = members.groupBy(*CROWD).agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return lookup_join(members, totals, CROWD, "inner").selectExpr(
        "node", "total - copies AS links", "root"
    )


def _compare_within_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return each matched ``node`` per tile with its matching row count (``links``) and tile-local component ``root``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        src, dst = np.concatenate(
            [np.zeros((2, 0), np.int64), *_iter_edges_by_cell(tile, threshold)], axis=1
        )
        degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        roots = nodes[_label_components(src, dst, len(tile))]
        return pa.table(
            {"node": nodes, "links": degrees.astype(np.int64), "root": roots}
        ).filter(degrees > 0)

    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *SHARD_KEY, "tile"
    )
    return repartitioned.groupBy(*SHARD_KEY, "tile").applyInArrow(
        compare_tile, "node long, links long, root long"
    )


def _iter_edges_by_cell(tile: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    """Yield each cell's edges as a 2 x N array of ``tile`` row indices: query rows, then their matching indexed rows."""
    vectors = normalise_rows(to_matrix(tile["vector"], len(tile["vector"][0])))
    home_cells = tile["home"].to_numpy()
    indexed_rows, query_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in TILE_SIDES
    )
    indexed_rows, cluster_ids = (
        indexed_rows[home_cells[indexed_rows].argsort()],
        tile["crowd"].to_numpy(),
    )
    probed_cells = tile["cells"].combine_chunks().take(query_rows)
    order = probed_cells.flatten().to_numpy().argsort()
    query_rows = query_rows[probed_cells.value_parent_indices().to_numpy()[order]]
    cells, query_starts = np.unique(
        probed_cells.flatten().to_numpy()[order], return_index=True
    )
    starts, ends = (
        home_cells[indexed_rows].searchsorted(cells, side) for side in ("left", "right")
    )
    cell_groups = zip(cells, np.split(query_rows, query_starts[1:]), starts, ends)
    for cell, queries, start, end in itertools.compress(cell_groups, starts < ends):
        candidates = indexed_rows[start:end]
        is_unique_pair = (home_cells[queries, None] != cell) | (
            queries[:, None] < candidates
        )
        not_intra_cluster = (cluster_ids[queries, None] != cluster_ids[candidates]) | (
            cluster_ids[candidates] == NO_CLUSTER
        )
        src, dst = np.nonzero(
            is_unique_pair
            & not_intra_cluster
            & (vectors[queries] @ vectors[candidates].T >= threshold)
        )
        yield np.stack([queries[src], candidates[dst]])


def _label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
