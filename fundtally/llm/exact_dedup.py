"""Incremental exact deduplication of a corpus that arrives in batches.

The new texts of each batch are persisted as an immutable snapshot, along with binary fuse filters of
their digests. A later batch is first deduplicated internally. Its digests are then checked against the
filters, and only the hits are compared, byte for byte, with the snapshot texts that have the same key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    sha2,
    substring,
)

from fundtally import files
from fundtally.llm.documents import select_texts
from fundtally.llm.fuse_filter import FuseFilter
from fundtally.llm.sieves import prefilter_by_key
from fundtally.llm.workers import prepare_workers
from fundtally.operators.joins import lookup_join
from fundtally.session import (
    make_unique_path,
    materialize,
    release,
    get_shuffle_partitions,
)

KEY_DIGITS = 15
KEYS_PER_TASK = 1_000_000
FILTER_SCHEMA = "shard long, shards long, seed long, segment_length long, slots binary"


@dataclass(frozen=True)
class Snapshot:
    """Distinct ``texts`` (``key``, ``doc_id``, ``text``) and membership ``filters`` of their keys, one per shard."""

    texts: DataFrame
    filters: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Load the snapshot stored in ``folder``."""
        return cls(
            *(
                spark.read.parquet(files.escape_glob(f"{folder}/{table}"))
                for table in ("texts", "filters")
            )
        )

    @classmethod
    def freeze(cls, batch: DataFrame, matches: DataFrame, folder: str) -> "Snapshot":
        """Write the texts of ``batch`` that ``matches`` marks as new to ``folder``, which must be unused."""
        spark = batch.sparkSession
        prepare_workers(spark)
        new_docs = matches.filter(~col("known") & (col("doc_id") == col("keep_id")))
        new_docs = new_docs.select("doc_id", _digest_to_key("text_sha256").alias("key"))
        select_texts(batch).join(new_docs, "doc_id").write.parquet(f"{folder}/texts")
        num_shards = max(
            get_shuffle_partitions(spark), -(-new_docs.count() // KEYS_PER_TASK)
        )

        def build_shard_filter(shard: tuple[pa.Scalar], keys: pa.Table) -> pa.Table:
            fuse = FuseFilter.build(keys["key"].to_numpy())
            row = {
                "shard": shard[0].as_py(),
                "shards": num_shards,
                **vars(fuse),
                "slots": fuse.slots.tobytes(),
            }
            return pa.Table.from_pylist([row])

        keys_by_shard = new_docs.select(
            "key", (col("key") % num_shards).alias("shard")
        ).groupBy("shard")
        keys_by_shard.applyInArrow(build_shard_filter, FILTER_SCHEMA).write.parquet(
            f"{folder}/filters"
        )
        return cls.open(spark, folder)

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of ``digests`` whose ``key`` may be in the snapshot, without reading its texts."""
        spark = digests.sparkSession
        prepare_workers(spark)
        metadata = self.filters.select("shards").first()
        num_shards = metadata.shards if metadata else 1
        # A batch may be far larger than the snapshot, so replicate each filter to as many buckets (lanes) as needed.
        num_buckets = num_shards * (digests.count() // (num_shards * KEYS_PER_TASK) + 1)

        def probe_filters(probe_keys: pa.Table, filters: pa.Table) -> pa.Table:
            hit_mask = np.zeros(len(probe_keys), bool)
            for row in filters.to_pylist():
                fuse = FuseFilter(
                    row["seed"],
                    row["segment_length"],
                    np.frombuffer(row["slots"], "<u2"),
                )
                hit_mask |= fuse.may_contain(probe_keys["key"].to_numpy())
            return probe_keys.select(["doc_id"]).filter(hit_mask)

        probe_keys = digests.select(
            "doc_id", "key", (col("key") % num_buckets).alias("lane")
        )
        filters = self.filters.withColumn(
            "lane", explode(sequence("shard", lit(num_buckets - 1), "shards"))
        )
        return (
            probe_keys.groupBy("lane")
            .cogroup(filters.groupBy("lane"))
            .applyInArrow(probe_filters, "doc_id long")
        )


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and the canonical document's ``keep_id`` for each document in ``batch``.

    A text is ``known`` if a snapshot contains it, in which case the snapshot's document is canonical.
    Otherwise ``keep_id`` is the largest id in the batch with that text.
    """
    texts = select_texts(batch)
    digests = materialize(
        texts.select("doc_id", sha2("text", 256).alias("text_sha256"))
    )
    groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("doc_id"))
    intermediates = [digests]
    if snapshots:
        keyed_groups = materialize(
            groups.withColumn("key", _digest_to_key("text_sha256"))
        )
        filter_hits = reduce(
            DataFrame.union, (snapshot.screen(keyed_groups) for snapshot in snapshots)
        )
        candidates = materialize(
            keyed_groups.select("doc_id", "key").join(
                filter_hits, "doc_id", "left_semi"
            )
        )
        groups = keyed_groups.join(
            _lookup_in_snapshots(texts, candidates, snapshots), "doc_id", "left"
        )
        intermediates += [keyed_groups, candidates]
    else:
        groups = groups.withColumn("stored_id", lit(None).cast("long"))
    canonical_ids = groups.select(
        "text_sha256",
        coalesce("stored_id", "doc_id").alias("keep_id"),
        col("stored_id").isNotNull().alias("known"),
    )
    matches = materialize(lookup_join(digests, canonical_ids, "text_sha256", "inner"))
    release(*intermediates)
    return matches


def _lookup_in_snapshots(
    texts: DataFrame, candidates: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    candidate_texts = prefilter_by_key(texts, candidates, "doc_id").join(
        candidates, "doc_id"
    )
    stored_texts = prefilter_by_key(
        reduce(DataFrame.unionByName, (snapshot.texts for snapshot in snapshots)),
        candidates,
        "key",
    )
    exact_matches = candidate_texts.join(
        stored_texts.withColumnRenamed("doc_id", "stored_id"), ["key", "text"]
    )
    return exact_matches.groupBy("doc_id").agg(F.max("stored_id").alias("stored_id"))


def _digest_to_key(digest: str) -> Column:
    return conv(substring(digest, 1, KEY_DIGITS), 16, 10).cast("long")


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Among identical texts, the largest id is kept. The corpus is processed as ``batches`` in descending id
    order, each deduplicated against the earlier snapshots; the batch count does not affect the result.
    Null and empty texts are duplicates of each other; for other edge cases see :mod:`fundtally.llm`.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    boundaries = (
        texts.agg(
            percentile_approx("doc_id", [i / batches for i in range(batches)])
        ).first()[0]
        or []
    )
    snapshots, folders, matches = [], [], []
    for lower_bound in sorted(set(boundaries[1:]), reverse=True):
        batch = texts.filter(col("doc_id") >= lower_bound)
        texts = texts.filter(col("doc_id") < lower_bound)
        matches.append(deduplicate_batch(batch, snapshots))
        folders.append(make_unique_path(spark, "snapshot"))
        snapshots.append(Snapshot.freeze(batch, matches[-1], folders[-1]))
        files.delete_on_exit(spark, folders[-1])
    matches.append(deduplicate_batch(texts, snapshots))
    for folder in folders:
        files.delete_scratch_dir(spark, folder)
    all_matches = reduce(DataFrame.unionByName, matches)
    group_sizes = all_matches.groupBy("keep_id").agg(count("*").alias("group_size"))
    is_canonical = (col("doc_id") == col("keep_id")).alias("kept")
    return lookup_join(all_matches, group_sizes, "keep_id", "inner").select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
    )
