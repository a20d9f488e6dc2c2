"""Bounded-size bitmap and Bloom filters that drop most unmatched rows before a join's shuffle.

The filters have no false negatives, so prefiltering does not change the result of an exact join.
Because their size is capped, the false positive rate grows with the number of keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    coalesce,
    conv,
    expr,
    floor,
    getbit,
    listagg,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rpad,
    shiftright,
    substr,
    xxhash64,
)

from fundtally.llm.jvm import call_java_udf, register_java_udfs

DEFAULT_SLOTS = 1 << 25
# The number of bits in one of Spark's built-in bitmaps.
BUCKET_SLOTS = 1 << 15
SLOTS_PER_HASH, MOST_SLOTS = 16, 1 << 28
HASHES_PER_CHUNK, BLOCK_WORDS = 1 << 19, 64
# Rows whose ids differ only in this many low bits are batched together before being partitioned into chunks.
BATCH_BITS = 12


def build_bitmap_filter(hashes: DataFrame, num_slots: int = DEFAULT_SLOTS) -> DataFrame:
    """Return one row with a ``bits`` bitmap (LSB first in each byte), set at each hash modulo ``num_slots``."""
    slot = pmod(hashes[0], lit(num_slots))
    buckets = hashes.groupBy(floor(slot / BUCKET_SLOTS).alias("id"))
    bucket_bitmaps = buckets.agg(
        bitmap_construct_agg(slot % BUCKET_SLOTS).alias("bits")
    )
    all_buckets = hashes.sparkSession.range(
        num_slots // BUCKET_SLOTS, numPartitions=1
    ).join(broadcast(bucket_bitmaps), "id", "left")
    all_buckets = all_buckets.withColumn(
        "bits", rpad(coalesce("bits", lit(b"")), lit(BUCKET_SLOTS // 8), lit(b"\0"))
    )
    return all_buckets.agg(
        expr("listagg(bits) WITHIN GROUP (ORDER BY id)").alias("bits")
    )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus some false positives, without shuffling ``df``."""
    return df.filter(_bitmap_might_contain(keys_df, key, DEFAULT_SLOTS))


def split_by_membership(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that cannot. ``key`` must have the same type in both."""
    might_match = _bitmap_might_contain(
        keys_df, key, _choose_slot_count(4 * keys_df.count())
    )
    return df.filter(might_match), df.filter(~might_match)


def _choose_slot_count(expected_items: int) -> int:
    return min(
        max(1 << (expected_items * SLOTS_PER_HASH).bit_length(), BUCKET_SLOTS),
        MOST_SLOTS,
    )


def _bitmap_might_contain(keys_df: DataFrame, key: str, num_slots: int) -> Column:
    slot = pmod(xxhash64(key), lit(num_slots))
    byte = substr(
        build_bitmap_filter(keys_df.select(xxhash64(key)), num_slots).scalar(),
        shiftright(slot, 3) + 1,
        lit(1),
    )
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), slot % 8) == 1


def prefilter_by_hash(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    expected_items: int,
    require_repeat: Column | bool = False,
) -> DataFrame:
    """Like :func:`prefilter_by_key`, but using a Bloom filter, for a very large ``df`` whose ``key`` is already a hash.

    ``expected_items`` is the approximate number of keys in ``keys_df``. Where ``require_repeat`` is true,
    a row only matches if its key occurs more than once in ``keys_df``.
    """
    register_java_udfs(df.sparkSession)
    return df.filter(
        might_contain(
            build_bloom_filter(
                keys_df.select(hash_to_bytes(key)),
                expected_items,
                repeats=require_repeat is not False,
            ),
            key,
            require_repeat,
        )
    )


def hash_to_bytes(key: str) -> Column:
    """Encode a 64-bit hash column as eight bytes."""
    return call_java_udf("Sieve.Pack", key)


def build_bloom_filter(
    hashes: DataFrame, expected_items: int, repeats: bool = False
) -> Column:
    """Build a Bloom filter sized for about ``expected_items`` hashes.

    Each input row holds any number of concatenated hashes, encoded as by :func:`hash_to_bytes`. A hash
    sets a few bits in two words, and a lookup usually takes a single read. Hashes are shuffled to their
    chunk of the filter in batches, since one row per hash would cost far more than its eight bytes.
    If the filter tracks ``repeats``, its false positives depend on the insertion order.
    """
    num_chunks = expected_items // HASHES_PER_CHUNK + 1
    words_per_chunk = (
        min(expected_items * SLOTS_PER_HASH, MOST_SLOTS)
        // 64
        // num_chunks
        // BLOCK_WORDS
        + 1
    ) * BLOCK_WORDS
    with_batch_id = hashes.toDF("hashes").withColumn(
        "batch", shiftright(monotonically_increasing_id(), BATCH_BITS)
    )
    batches = (
        with_batch_id.dropna().groupBy("batch").agg(listagg("hashes").alias("hashes"))
    )
    chunk_hashes = batches.select(
        posexplode(call_java_udf("Sieve.Deal", "hashes", lit(num_chunks)))
    )
    chunk_hashes = (
        hashes.sparkSession.range(num_chunks, numPartitions=1)
        .withColumn("hashes", lit(b""))
        .union(chunk_hashes)
    )
    bits = call_java_udf(
        "Sieve.Fill",
        listagg("hashes"),
        lit(num_chunks),
        lit(words_per_chunk),
        lit(repeats),
    )
    return (
        chunk_hashes.groupBy("id")
        .agg(bits.alias("bits"))
        .agg(expr("listagg(bits) WITHIN GROUP (ORDER BY id)"))
        .scalar()
    )


def might_contain(
    bloom_filter: Column, key: str, require_repeat: Column | bool = False
) -> Column:
    """Test whether ``key`` may be in a filter from :func:`build_bloom_filter`, more than once if ``require_repeat`` is true."""
    return call_java_udf("Sieve.Holds", bloom_filter, key, lit(require_repeat))
