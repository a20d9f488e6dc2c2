"""Restore obfuscated words using a character n-gram model that may be too large for one machine.

The corpus n-gram counts remain in a distributed table. A bounded number of the most frequent n-grams
are broadcast and serve nearly all lookups. For the rest, each document lists the few n-grams that could
change its restored text and fetches their counts with a join. Results do not depend on the broadcast cutoff.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, struct

from fundtally.llm.deobfuscation import CharNgramModel, Counts, ngram_counts
from fundtally.llm.workers import count_by_key, map_texts
from fundtally.operators.joins import lookup_join
from fundtally.session import materialize, release, get_shuffle_partitions

# Each broadcast n-gram uses 20 to 28 bytes in every Python process.
MAX_BROADCAST_NGRAMS = 1 << 20


@dataclass(frozen=True)
class Restorer:
    """A table of n-gram counts (``key``, ``amount``) and a broadcast model of those with counts above ``rare_up_to``."""

    counts: DataFrame
    rare_up_to: int
    common: Broadcast

    @classmethod
    def train(
        cls, texts: DataFrame, max_broadcast: int = MAX_BROADCAST_NGRAMS
    ) -> "Restorer":
        """Count the n-grams of every ``text``, after lowercasing and collapsing whitespace."""
        counts = materialize(count_by_key(texts.select("text"), ngram_counts))
        bit_length_histogram = dict(
            counts.groupBy(length(F.bin("amount"))).count().collect()
        )
        cutoff_bits = next(
            n
            for n in range(64)
            if sum(bit_length_histogram.get(bits, 0) for bits in range(n + 1, 64))
            <= max_broadcast
        )
        rare_up_to = 2**cutoff_bits - 1
        common_counts = Counts(
            *(
                column.to_numpy()
                for column in counts.filter(col("amount") > rare_up_to).toArrow()
            )
        )
        return cls(
            counts,
            rare_up_to,
            texts.sparkSession.sparkContext.broadcast(
                CharNgramModel(common_counts, rare_up_to)
            ),
        )

    def map_restored(
        self,
        df: DataFrame,
        batch_fn: Callable[[pa.RecordBatch, pa.Array], Mapping],
        schema: str,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch and its restored ``text``, producing rows of ``schema``.

        ``doc_id`` must be unique in ``df``.
        """
        broadcast_model = self.common
        has_rare = self.rare_up_to > 0

        def restore_batch(batch: pa.RecordBatch) -> Mapping:
            rare_counts = (
                Counts(
                    *(field.to_numpy() for field in batch["rare"].flatten().flatten())
                )
                if has_rare
                else None
            )
            return batch_fn(
                batch, broadcast_model.value.restore(batch["text"], rare_counts)
            )

        return map_texts(
            self._with_rare_counts(df) if has_rare else df, restore_batch, schema
        )

    def close(self) -> None:
        """Release the counts table and destroy the broadcast."""
        release(self.counts)
        self.common.destroy()

    def _with_rare_counts(self, df: DataFrame) -> DataFrame:
        broadcast_model = self.common

        def find_lookup_keys(batch: pa.RecordBatch) -> dict:
            row_indices, keys = broadcast_model.value.open_questions(batch["text"])
            return {
                "doc_id": batch["doc_id"].take(row_indices),
                "key": keys.view(np.int64),
            }

        lookup_keys = map_texts(
            df.select("doc_id", "text"), find_lookup_keys, "doc_id long, key long"
        )
        rare_counts = lookup_join(
            lookup_keys,
            self.counts.filter(col("amount") <= self.rare_up_to),
            "key",
            "inner",
        )
        by_document = rare_counts.repartition(
            get_shuffle_partitions(df.sparkSession), "doc_id"
        ).groupBy("doc_id")
        return df.join(
            by_document.agg(collect_list(struct("key", "amount")).alias("rare")),
            "doc_id",
            "left",
        )
