"""Streaming jobs that update review metrics as reviews arrive.

Reviews can arrive weeks late and must still be counted, so none of these jobs sets a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    struct,
    to_json,
    try_divide,
    unix_micros,
)

from fundtally.functions.digests import sha256_digest
from fundtally.functions.ratings import CRITERIA, rating, review_score
from fundtally.operators.buckets import bucket_and_sort, prune_buckets
from fundtally.operators.reviews import PAIR_KEYS
from fundtally.operators.withdrawals import drop_withdrawn
from fundtally.session import ROCKSDB_STATE_SETTINGS, materialize, overridden
from fundtally.sinks.outputs import QUARANTINE, RESULT, Output, OutputFolder, Version
from fundtally.sinks.upserts import KeyedTable
from fundtally.sources.tables import Source, read_table
from fundtally.streaming.batches import AVAILABLE_NOW, Pace, read_stream, run_batches

AVERAGED_COLUMNS = ("score", *CRITERIA)
AVERAGES_SCHEMA = (
    "challenge string, reviews bigint, valid_reviews bigint, "
    + ", ".join(
        f"avg_{name} double, {name}_sum double, {name}_count bigint"
        for name in AVERAGED_COLUMNS
    )
)
DAILY_SCHEMA = "challenge string, review_day date, reviews bigint, late_reviews bigint"
LATEST_SCHEMA = (
    "proposal_id bigint, assessor_id bigint, submitted_at timestamp, received_at timestamp,"
    " impact double, feasibility double, auditability double"
)

# Ordering columns that determine an assessor's latest review of a proposal.
REVISION_ORDER_COLUMNS = ("submitted_at", "received_at", *CRITERIA)

MICROSECONDS_PER_DAY = 86_400_000_000


def stream_criteria_score(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain review counts and unrounded averages per challenge, using a static withdrawals table."""
    reviews = read_stream(spark, source, "assessments", pace).select(
        "proposal_id", "challenge", *CRITERIA
    )
    withdrawn_ids = (
        read_table(spark, source, "withdrawals").select("proposal_id").distinct()
    )
    withdrawn_ids = materialize(bucket_and_sort(withdrawn_ids, ["proposal_id"]))
    table = KeyedTable(
        OutputFolder(spark, output), RESULT, AVERAGES_SCHEMA, ["challenge"]
    )
    averages = {
        f"avg_{name}": try_divide(f"{name}_sum", f"{name}_count")
        for name in AVERAGED_COLUMNS
    }

    def apply_batch(version: Version, batch: DataFrame) -> None:
        withdrawals = prune_buckets(withdrawn_ids, batch, ["proposal_id"])
        deltas = drop_withdrawn(aggregate_by_proposal(batch), withdrawals).drop(
            "proposal_id"
        )
        table.add(version, deltas, valid_reviews=col("impact_count"), **averages)

    run_batches(reviews, table.folder, apply_batch, pace)
    return table.read().select("challenge", "reviews", "valid_reviews", *averages)


def aggregate_by_proposal(reviews: DataFrame) -> DataFrame:
    """Pre-aggregate sums and counts per challenge and proposal, so heavily reviewed proposals do not skew joins."""
    metrics = {"score": review_score()} | {
        criterion: rating(criterion) for criterion in CRITERIA
    }
    return (
        reviews.dropna(subset="challenge")
        .groupBy("challenge", "proposal_id")
        .agg(
            count("*").alias("reviews"),
            *(F.sum(value).alias(f"{name}_sum") for name, value in metrics.items()),
            *(count(value).alias(f"{name}_count") for name, value in metrics.items()),
        )
    )


def stream_daily_reviews(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain distinct review counts per challenge and submission day, updating earlier days for late data."""
    reviews = read_stream(
        spark, source, "assessments", pace, "submitted_at", "received_at"
    )
    table = KeyedTable(
        OutputFolder(spark, output), RESULT, DAILY_SCHEMA, ["challenge", "review_day"]
    )

    def apply_batch(version: Version, new_reviews: DataFrame) -> None:
        counts = {"reviews": lit(1), "late_reviews": col("late").cast("int")}
        table.add(version, new_reviews.withColumns(counts).drop("late"))

    # State grows with every review, so keep it off-heap in RocksDB regardless of the session config.
    with overridden(spark, ROCKSDB_STATE_SETTINGS):
        run_batches(
            deduplicate_reviews(reviews), table.folder, apply_batch, pace, "update"
        )
    return table.read()


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Emit each distinct review's challenge, UTC day and ``late`` flag once, in the first batch that contains it.

    Duplicates can arrive at any time, so the state store keeps a digest of every review. This uses an
    aggregation because, unlike ``dropDuplicates``, it combines duplicates before the shuffle.
    A review is new if its earliest and latest batch timestamps are equal.
    """
    epoch_micros = {
        column: unix_micros(column) for column in ("submitted_at", "received_at")
    }
    review_day = date_from_unix_date(
        floor(col("submitted_at") / MICROSECONDS_PER_DAY).cast("int")
    )
    return (
        reviews.dropna(subset=["challenge", "submitted_at"])
        .withColumns(epoch_micros)
        .withColumn("review", sha256_digest(to_json(struct("*"))))
        .withColumn(
            "late", col("received_at") - col("submitted_at") > MICROSECONDS_PER_DAY
        )
        .withColumn("batch_time", current_timestamp())
        .groupBy("review", "challenge", review_day.alias("review_day"), "late")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("review", "is_new")
    )


def stream_latest_reviews(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each assessor's latest review of each proposal, and quarantine reviews missing either id.

    The upsert keeps the newer of two reviews, so the stream is stateless.
    """
    reviews = read_stream(
        spark, source, "assessments", pace, "assessor_id", "submitted_at", "received_at"
    )
    table = KeyedTable(
        OutputFolder(spark, output),
        RESULT,
        LATEST_SCHEMA,
        PAIR_KEYS,
        newest_by=REVISION_ORDER_COLUMNS,
    )

    def apply_batch(version: Version, batch: DataFrame) -> None:
        table.upsert(version, get_latest_reviews(batch))
        version.write(
            QUARANTINE,
            batch.filter(col("proposal_id").isNull() | col("assessor_id").isNull()),
        )

    run_batches(reviews, table.folder, apply_batch, pace)
    return table.read().drop("received_at")


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per non-null proposal and assessor by :data:`REVISION_ORDER_COLUMNS`, nulls lowest."""
    return (
        reviews.dropna(subset=PAIR_KEYS)
        .withColumns({criterion: rating(criterion) for criterion in CRITERIA})
        .groupBy(*PAIR_KEYS)
        .agg(F.max(struct(*REVISION_ORDER_COLUMNS)).alias("latest"))
        .select(*PAIR_KEYS, "latest.*")
    )
