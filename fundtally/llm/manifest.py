"""A Merkle manifest of a dataset: a single root digest, and a short inclusion proof for each row.

The rows of each source form a tree, and the subroots of these trees form a top-level tree. At every level
a node reads its siblings from lag and lead columns at fixed offsets, masked by its slot and by the size of
its sibling group, and the first child of each group computes the parent hash. A window partition spans only
a few groups, so a source of any size is distributed across all tasks. Texts are hashed at the scan and never
shuffled. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    first,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    when,
    zeroifnull,
)

from fundtally import files
from fundtally.operators.joins import lookup_join
from fundtally.operators.windows import (
    SLICE_COLUMN,
    SlicedWindow,
    group_sum,
    sum_before,
)
from fundtally.session import (
    materialize,
    release,
    get_shuffle_partitions,
    replace_materialized,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
RUNS_PER_WINDOW = 4
# One step per level, from leaf to root: the concatenated sibling digests to the left and right of the path.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's ``fields``, each encoded as ``<byte length>:<text>``, or as ``-`` if null."""
    values = (col(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a ``leaf`` and the sibling digests in its ``proof``."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


@dataclass(frozen=True)
class Manifest:
    """The ``leaves`` of a dataset, and the ``branches``: the partial proof shared by each group of sibling leaves.

    Full proofs are assembled on read, since they are about 50 times the size of their leaves.
    """

    leaves: DataFrame
    branches: DataFrame
    fields: Sequence[str] = LEAF_FIELDS
    fan_out: int = FAN_OUT

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        fields: Sequence[str] = LEAF_FIELDS,
        fan_out: int = FAN_OUT,
    ) -> "Manifest":
        """Build a manifest over the given ``fields`` of ``docs``, which must also have ``doc_id`` and ``source``.

        Leaves are sorted by id within each source, and sources in byte order. Until one node remains, each group
        of ``fan_out`` nodes is reduced to the SHA-256 of its concatenated hex digests; the last group may be smaller.

        Every row is a leaf, including duplicates. Null ids and the null source sort first, and rows with
        the same id are ordered by digest. A null field hashes differently from an empty one, texts are
        never truncated, and other columns are ignored. An empty table has no root.
        """
        if fan_out < 2:
            raise ValueError("A node needs room for at least two children.")
        digests = materialize(
            docs.select("source", "doc_id", leaf_digest(fields).alias("node"))
        )
        source_trees = _MerkleForest(["source"], fan_out)
        top_tree = _MerkleForest([], fan_out)
        leaves = source_trees.number(digests, ["doc_id", "node"])
        source_levels = source_trees.levels_above(leaves)
        subroots = top_tree.number(
            source_levels[-1].select("source", "node"), ["source"]
        )
        top_levels = top_tree.levels_above(subroots)

        root = top_levels[-1].select(
            "position",
            col("node").alias("root"),
            array().cast(PROOF_TYPE).alias("proof"),
        )
        subroot_proofs = top_tree.descend(root, [subroots, *top_levels[:-1]])
        source_roots = subroot_proofs.select(
            "source",
            lit(0).alias("position"),
            col("node").alias("subroot"),
            "root",
            "proof",
        )
        branches = materialize(
            source_trees.descend(source_roots, source_levels[:-1]).select(
                *source_roots.columns
            )
        )
        release(digests, subroots, *source_levels, *top_levels)
        return cls(leaves, branches, tuple(fields), fan_out)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load the manifest saved in ``folder``."""
        tables = ("leaves", "branches", "settings")
        leaves, branches, settings = (
            spark.read.parquet(files.escape_glob(f"{folder}/{table}"))
            for table in tables
        )
        return cls(leaves, branches, *settings.first())

    def save(self, folder: str) -> None:
        """Write the manifest to ``folder``, which must be unused. A partially written manifest cannot be opened."""
        one_row = self.leaves.sparkSession.range(1, numPartitions=1)
        settings = one_row.select(
            lit(list(self.fields)).alias("fields"), lit(self.fan_out).alias("fan_out")
        )
        for table, df in {
            "leaves": self.leaves,
            "branches": self.branches,
            "settings": settings,
        }.items():
            df.write.parquet(f"{folder}/{table}")

    def root(self) -> str | None:
        """Return the root digest of the dataset."""
        return self.branches.agg(first("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return each row's ``source``, ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``; see :func:`compute_root_from_proof`."""
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` with the ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

        Each entry is checked against the row with the same id. If there are several, an unchanged row is
        preferred, then the one with the lowest digest. If there is none, ``folded_root`` is null.
        """
        actual_digests = materialize(
            docs.select("doc_id", leaf_digest(self.fields).alias("node"))
        )
        distinct_digests = actual_digests.distinct().withColumn(
            "unchanged", col("node")
        )
        min_digests = actual_digests.groupBy("doc_id").agg(
            F.min("node").alias("lowest")
        )
        joined = lookup_join(
            self.leaves, distinct_digests, ["doc_id", "node"], match_nulls=True
        )
        joined = lookup_join(joined, min_digests, "doc_id", match_nulls=True)
        joined = joined.select(
            *self.leaves.columns, coalesce("unchanged", "lowest").alias("shown")
        )
        proofs = self._with_proofs(joined)
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof(col("shown"), col("proof"))
        ).drop("shown")
        return recomputed.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each row of ``docs`` that is not in the manifest because it was added or modified."""
        actual_digests = docs.select("doc_id", leaf_digest(self.fields).alias("node"))
        return lookup_join(
            actual_digests, self.leaves.select("node").distinct(), "node", "left_anti"
        ).select("doc_id")

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        proofs = _MerkleForest(["source"], self.fan_out).descend(
            self.branches, [leaves]
        )
        return proofs.drop("position", "size").withColumnRenamed("node", "leaf")


@dataclass(frozen=True)
class _MerkleForest:
    """One Merkle tree per value of ``keys``. A level holds each ``node``, its ``position`` and the level's ``size``."""

    keys: Sequence[str]
    fan_out: int

    def number(self, nodes: DataFrame, order: Sequence[str]) -> DataFrame:
        """Number ``nodes`` and materialize them as the leaf level. A tiebreaker keeps duplicates from causing skew."""
        window = SlicedWindow(self.keys, [*order, "tie"])
        sliced = window.slice(nodes.withColumn("tie", monotonically_increasing_id()))
        repartitioned = sliced.repartitionById(
            get_shuffle_partitions(nodes.sparkSession), SLICE_COLUMN
        )
        numbered = window.add(
            repartitioned, position=sum_before(lit(1)), size=group_sum(lit(1))
        )
        return replace_materialized(
            sliced, numbered.select(*nodes.columns, "position", "size")
        )

    def levels_above(self, level: DataFrame) -> list[DataFrame]:
        """Materialize the parent levels (at least one) up to the roots. Roots of shorter trees are carried up unchanged."""
        levels = []
        max_size = level.agg(zeroifnull(F.max("size"))).first()[0]
        while not levels or self.fan_out ** len(levels) < max_size:
            first_children = self._with_siblings(level).filter(
                col("position") % self.fan_out == 0
            )
            parent_digest = when(
                col("size") > 1, sha2(concat("node", "right"), 256)
            ).otherwise(col("node"))
            position_and_size = (
                expr(f"position DIV {self.fan_out}"),
                expr(f"(size + {self.fan_out - 1}) DIV {self.fan_out}"),
            )
            parents = first_children.select(
                *self.keys, parent_digest, *position_and_size
            ).toDF(*self.keys, "node", "position", "size")
            levels.append(level := materialize(parents))
        return levels

    def descend(self, parents: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
        """Propagate the columns of ``parents`` down to ``levels[0]``, extending the ``proof`` at each level.

        Each parent is joined only to its first child and forward-filled to the others within their window,
        so neither siblings nor proofs are shuffled once per child.
        """
        inherited_cols = parents.drop(*self.keys, "position").columns
        for level in reversed(levels):
            first_child_position = (col("position") * self.fan_out).alias("position")
            parent_lookup = parents.select(
                *self.keys,
                first_child_position,
                struct(*inherited_cols).alias("parent"),
            )
            children = self._with_siblings(
                lookup_join(
                    level, parent_lookup, [*self.keys, "position"], match_nulls=True
                )
            )
            fill_window = self._window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            children = children.withColumn(
                "parent", last("parent", ignorenulls=True).over(fill_window)
            )
            extended_proof = when(
                col("size") > 1, array_prepend("parent.proof", struct("left", "right"))
            )
            updated_parent = col("parent").withField(
                "proof", coalesce(extended_proof, "parent.proof")
            )
            parents = children.withColumn("parent", updated_parent).select(
                *level.columns, "parent.*"
            )
        return parents

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "stretch").orderBy("position")

    def _with_siblings(self, level: DataFrame) -> DataFrame:
        slot = col("position") % self.fan_out
        group_size = least(col("size") - col("position") + slot, lit(self.fan_out))
        level = level.withColumn(
            "stretch", expr(f"position DIV {self.fan_out * RUNS_PER_WINDOW}")
        )
        window = self._window
        offsets = range(1, self.fan_out)
        left = (
            when(offset <= slot, lag("node", offset).over(window))
            for offset in reversed(offsets)
        )
        right = (
            when(slot + offset < group_size, lead("node", offset).over(window))
            for offset in offsets
        )
        return level.withColumns(
            {"left": concat_ws("", *left), "right": concat_ws("", *right)}
        )
