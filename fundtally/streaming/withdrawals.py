"""Streaming review metrics that remain correct when reviews and withdrawals arrive in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from fundtally.functions.ratings import CRITERIA
from fundtally.operators.reviews import aggregate_score_totals
from fundtally.operators.withdrawals import (
    drop_withdrawn,
    flag_withdrawn,
    filter_withdrawn,
)
from fundtally.session import cached
from fundtally.sinks.outputs import RESULT, Output, OutputFolder, Version
from fundtally.sinks.upserts import KeyedTable
from fundtally.sources.tables import Source
from fundtally.streaming.batches import AVAILABLE_NOW, Pace, read_stream, run_batches

METRICS_SCHEMA = (
    "challenge string, standing_reviews bigint, withdrawn_reviews bigint, mean_score double,"
    " scored bigint, score_sum double"
)
PROPOSAL_TOTALS_SCHEMA = "proposal_id bigint, challenge string, reviews bigint, scored bigint, score_sum double"
NOTICES_SCHEMA = "proposal_id bigint, is_notice boolean"


def stream_withdrawal_corrections(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain review metrics per challenge, correcting them retroactively when a proposal is withdrawn."""
    reviews = read_stream(spark, source, "assessments", pace).dropna(subset="challenge")
    notices = read_stream(spark, source, "withdrawals", pace)
    events = reviews.select(
        "proposal_id", "challenge", *CRITERIA, lit(False).alias("is_notice")
    ).unionByName(
        notices.select("proposal_id", lit(True).alias("is_notice")),
        allowMissingColumns=True,
    )
    folder = OutputFolder(spark, output)
    state = ReviewMetricsState(folder)
    run_batches(events, folder, state.apply_batch, pace)
    return state.figures.read().drop("scored", "score_sum")


class ReviewMetricsState:
    """Published metrics and the state needed to correct them: per-proposal totals and processed withdrawal notices."""

    def __init__(self, folder: OutputFolder):
        self.folder = folder
        self.figures = KeyedTable(folder, RESULT, METRICS_SCHEMA, ["challenge"])
        self.notices = KeyedTable(folder, "notices", NOTICES_SCHEMA, ["proposal_id"])
        self.counted = KeyedTable(
            folder,
            "counted_reviews",
            PROPOSAL_TOTALS_SCHEMA,
            ["proposal_id", "challenge"],
            found_by=["proposal_id"],
        )

    def apply_batch(self, version: Version, events: DataFrame) -> None:
        """Add a batch's reviews to the metrics and retract the earlier totals of newly withdrawn proposals."""
        with cached(
            aggregate_score_totals(events, "is_notice", "proposal_id", "challenge")
        ) as totals:
            self._book(version, totals)

    def _book(self, version: Version, totals: DataFrame) -> None:
        existing_notices = self.notices.read_keys(totals)
        new_notices = drop_withdrawn(
            totals.filter("is_notice").select("proposal_id", "is_notice"),
            existing_notices,
        )
        incoming = flag_withdrawn(
            totals.filter(~col("is_notice")), existing_notices.unionByName(new_notices)
        )
        retractions = filter_withdrawn(self.counted.read_keys(new_notices), new_notices)

        withdrawn_flag = col("withdrawn").cast("int")
        deltas = _compute_deltas(
            incoming, 1 - withdrawn_flag, withdrawn_flag
        ).unionByName(_compute_deltas(retractions, lit(-1), lit(1)))
        self.figures.add(version, deltas, mean_score=try_divide("score_sum", "scored"))
        self.notices.upsert(version, new_notices)
        self.counted.add(
            version, incoming.filter(~col("withdrawn")).drop("is_notice", "withdrawn")
        )


def _compute_deltas(
    totals: DataFrame, standing_weight: Column, withdrawn_weight: Column
) -> DataFrame:
    """Compute metric deltas by multiplying ``totals`` by the weights for standing and withdrawn reviews."""
    return totals.select(
        "challenge",
        (standing_weight * col("reviews")).alias("standing_reviews"),
        (withdrawn_weight * col("reviews")).alias("withdrawn_reviews"),
        (standing_weight * col("scored")).alias("scored"),
        (standing_weight * col("score_sum")).alias("score_sum"),
    )
