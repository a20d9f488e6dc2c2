"""Tests that hot keys do not cause task skew and that micro-batch shuffle volume scales with batch size."""

import pytest
from pyspark.sql.types import StructType

from fundtally.jobs import JOBS
from fundtally.operators.graphs import compute_hop_distances
from fundtally.plans.analyses.funds import measure_overlap
from fundtally.plans.reports.top_proposals import summarize_top_ratings
from fundtally.schemas import TABLES
from tests.event_log import logged_work
from tests.support import LARGE_TABLE_CONF, assert_rows, settings

# SQL expressions that generate each table's rows from the ``id`` column of ``spark.range``.
SYNTHETIC_COLUMN_EXPRS = {
    "assessments": [
        "id AS proposal_id",
        "string(id) AS challenge",
        "timestamp_seconds(id) AS submitted_at",
    ],
    "withdrawals": ["id - 1 AS proposal_id"],
    "proposals": ["id AS proposal_id", "string(id) AS challenge"],
    "voting_results": ["id - 1 AS internal_id", "'FUNDED' AS status"],
    "entities": ["id AS row_no", "id - 1 AS proposal_id"],
    "proposal_catalog": ["id AS pos", "id", "1L AS category"],
    "challenge_map": ["id AS pos", "id"],
    "ideas": [
        "id AS campaign_id",
        "0 AS page",
        "0 AS slot",
        "id AS author_id",
        "'Assess QA' AS stage_label",
    ],
}
# Job name -> (streaming input tables, static input tables).
STREAMS = {
    "stream_criteria_score": (["assessments"], ["withdrawals"]),
    "stream_daily_reviews": (["assessments"], []),
    "stream_withdrawal_corrections": (["assessments", "withdrawals"], []),
    "stream_participant_counts": (["ideas"], []),
    "stream_funded_by_challenge": (["voting_results"], ["proposals"]),
    "stream_assign_challenges": (["entities"], ["proposal_catalog", "challenge_map"]),
}


def test_overlap_avoids_skew_for_participant_in_many_campaigns(spark, tmp_path):
    null_contributors = "CAST(NULL AS array<struct<id: bigint>>) AS contributors"
    ideas = spark.range(4000).selectExpr(
        "id AS campaign_id", "1L AS group_id", "7L AS author_id", null_contributors
    )
    with logged_work(spark, tmp_path) as metrics:
        assert measure_overlap(ideas).count() == 4000 * 3999 // 2
    assert metrics.largest_share(least_rows=1_000_000) < 0.3


def test_hop_distances_avoid_skew_between_two_high_degree_nodes(spark, tmp_path):
    edges = (
        spark.range(2, 4002)
        .selectExpr("id % 2 AS low", "id AS high")
        .union(spark.sql("SELECT 2L, 3L"))
    )
    query_pairs = spark.range(2, 1002).selectExpr("1 - id % 2 AS low", "id AS high")
    with logged_work(spark, tmp_path) as metrics:
        assert_rows(
            compute_hop_distances(query_pairs, edges, max_hops=3),
            [(1, 2, 2), (0, 3, 2)],
        )
    assert metrics.largest_share(least_rows=1_000_000) < 0.5


def test_top_ratings_avoid_skew_for_large_challenge_with_distinct_ratings(
    spark, tmp_path
):
    proposals = spark.range(100_000).selectExpr(
        "'Open' AS challenge", "1 + id / 25000 AS rating"
    )
    with settings(spark, LARGE_TABLE_CONF), logged_work(spark, tmp_path) as metrics:
        assert_rows(
            summarize_top_ratings(proposals), [("Open", 4.8, 4.6, 4.99996, 1.0)]
        )
    assert metrics.largest_share(least_rows=50_000) < 0.5


@pytest.mark.parametrize("name", STREAMS)
def test_single_row_micro_batch_does_not_reshuffle_history(
    spark, tmp_path, monkeypatch, name
):
    def append_rows(table_name: str, start: int, count: int) -> None:
        df = spark.range(start, start + count, numPartitions=1).selectExpr(
            *SYNTHETIC_COLUMN_EXPRS[table_name]
        )
        df.to(StructType.fromDDL(TABLES[table_name].schema)).write.mode(
            "append"
        ).parquet(str(tmp_path / table_name))

    job, (streaming_tables, static_tables), shuffle_counts = (
        JOBS[name],
        STREAMS[name],
        [],
    )
    run_batches = job.__globals__["run_batches"]

    def run_with_metrics(*args) -> None:
        with logged_work(spark, tmp_path) as metrics:
            run_batches(*args)
        shuffle_counts.append(metrics.shuffled)

    monkeypatch.setitem(job.__globals__, "run_batches", run_with_metrics)
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": "2"}):
        for table_names, start, count in (
            (streaming_tables + static_tables, 0, 5000),
            (streaming_tables, 5000, 1),
        ):
            for table_name in table_names:
                append_rows(table_name, start, count)
            job(spark, tmp_path, tmp_path / "output")
    assert shuffle_counts[0] >= 5000 and shuffle_counts[1] < 100
