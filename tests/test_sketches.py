"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product
from statistics import mean

import pytest
from pyspark.sql.functions import col, format_string, lit, when, xxhash64

from fundtally.functions.ratings import CRITERIA
from fundtally.plans.sketches.distributions import (
    approx_ask_quantiles,
    approx_top_fraction_mean,
    build_score_histograms,
)
from fundtally.plans.sketches.people import approx_participants, find_heavy_hitters
from fundtally.schemas import TABLES
from tests.support import assert_rows, get_latest_version, read_table_rows, table


def create_ideas_df(spark, count: int, **columns):
    return (
        spark.range(count)
        .withColumns(columns)
        .unionByName(table(spark, "ideas"), allowMissingColumns=True)
    )


def test_participant_estimates_are_within_tolerance_at_every_grain(spark, dirty):
    fund_by_campaign = {
        row["campaign_id"]: row["group_id"]
        for row in read_table_rows(dirty, "campaigns")
    }
    participants_by_scope = defaultdict(set)
    for idea in read_table_rows(dirty, "ideas"):
        participants = {
            idea["author_id"],
            *(person and person["id"] for person in idea["contributors"] or []),
        } - {None}
        if idea["stage_label"] == "Assess QA" and participants:
            for scope in (
                ("campaign", idea["campaign_id"]),
                ("fund", fund_by_campaign.get(idea["campaign_id"])),
                ("all", None),
            ):
                participants_by_scope[scope] |= participants
    del participants_by_scope["fund", None]
    estimates = {
        (row.grain, row.scope_id): row.participants
        for row in approx_participants(spark, dirty).collect()
    }
    assert estimates == {
        scope: pytest.approx(len(participants), rel=0.03, abs=1)
        for scope, participants in participants_by_scope.items()
    }


def test_sketch_size_is_bounded_for_large_campaign(spark, tmp_path):
    ideas = create_ideas_df(
        spark,
        300_000,
        campaign_id=lit(1),
        stage_label=lit("Assess QA"),
        author_id=col("id"),
    )
    estimates = approx_participants(
        spark, {"ideas": ideas, "campaigns": table(spark, "campaigns")}, tmp_path
    )
    assert [row.participants for row in estimates.collect()] == [
        pytest.approx(300_000, rel=0.03)
    ] * 2
    assert (
        len(get_latest_version(spark, tmp_path).read("summaries").first().sketch)
        < 17_000
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark):
    amount = xxhash64("id")
    stage = (
        when(col("id") < 3, "tiny").when(col("id") == 3, "unreadable").otherwise("huge")
    )
    custom_fields = when(
        col("id") != 3, format_string('{"requested_funds":%d}', amount)
    )
    ideas = create_ideas_df(
        spark, 100_000, stage_label=stage, custom_fields=custom_fields, amount=amount
    )
    amounts_by_stage = defaultdict(list)
    for row in ideas.select("stage_label", "amount").orderBy("amount").collect():
        amounts_by_stage[row.stage_label].append(row.amount)

    estimates = approx_ask_quantiles(spark, {"ideas": ideas}).collect()
    assert_rows(
        [row[:2] for row in estimates], product(["tiny", "huge"], [10, 50, 90, 99])
    )
    for label, pct, count, estimate in estimates:
        rank = bisect_right(amounts_by_stage[label], estimate)
        assert (
            count == len(amounts_by_stage[label])
            and bisect_left(amounts_by_stage[label], estimate) < rank
        )
        assert abs(rank - count * pct / 100) <= 0.001 * count + 1


def test_top_fraction_mean_is_within_half_a_bin_width(spark, dirty):
    withdrawn_ids = {
        row["proposal_id"] for row in read_table_rows(dirty, "withdrawals")
    }
    scores_by_scope = defaultdict(list)
    for review in read_table_rows(dirty, "assessments"):
        ratings = [review[name] for name in CRITERIA if 1 <= (review[name] or 0) <= 5]
        if (
            ratings
            and review["challenge"] is not None
            and review["proposal_id"] not in withdrawn_ids
        ):
            for scope in (review["challenge"], None):
                scores_by_scope[scope].append(mean(ratings))
    expected = []
    for scope, scores in scores_by_scope.items():
        k = round(len(scores) / 10)
        expected.append(
            (scope, len(scores), k, mean(sorted(scores)[-k:]) if k else None)
        )
    assert_rows(approx_top_fraction_mean(spark, dirty), expected, tolerance=0.005)


def test_histogram_size_is_bounded_when_all_scores_are_distinct(spark):
    reviews = spark.range(50_000).withColumns(
        {"challenge": lit("A")} | {c: col("id") / 8_000 for c in CRITERIA}
    )
    assert len(build_score_histograms(reviews).first().bins) == 401


def test_finds_heavy_hitters_among_many_infrequent_assessors(spark):
    row_id = col("id")
    assessor_id = (
        when(row_id % 3 == 1, -1)
        .when(row_id % 999 == 0, -2)
        .when(row_id % 1200 == 3, -3)
        .otherwise(row_id)
    )
    heavy_hitters = find_heavy_hitters(
        spark.range(120_000).select(assessor_id.alias("assessor_id"))
    )
    assert_rows(heavy_hitters, [(-1, 40_000, 120_000), (-2, 121, 120_000)])


def test_overall_row_is_returned_for_empty_input(spark):
    empty_tables = {name: table(spark, name) for name in TABLES}
    assert_rows(approx_participants(spark, empty_tables), [("all", None, 0)])
    assert_rows(approx_top_fraction_mean(spark, empty_tables), [(None, 0, 0, None)])
    assert_rows(approx_ask_quantiles(spark, empty_tables), [])
