"""Tests for the reusable operators, using brute-force references and skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, zeroifnull

from fundtally.operators.joins import first_per_key, last_per_key, lookup_join
from fundtally.operators.pages import compute_crawl_progress
from fundtally.operators.participants import (
    count_participants_by_role,
    aggregate_participation,
)
from fundtally.operators.votes import join_votes
from fundtally.operators.windows import (
    SLICE_COLUMN,
    SlicedWindow,
    group_sum,
    max_before,
    sum_before,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    get_physical_plan,
    settings,
    table,
)

SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def create_skewed_df(spark, num_rows: int):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 101)
    return spark.range(num_rows, numPartitions=8).select("id", key.alias("key"))


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([(1,), (None,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert_rows(lookup_join(df, lookup_df, "key"), [(1, "one"), (None, None)])
    assert_rows(
        lookup_join(df, lookup_df, "key", match_nulls=True),
        [(1, "one"), (None, "none")],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark, how):
    with settings(spark, LARGE_TABLE_CONF | SKEW_JOIN_CONF):
        df = create_skewed_df(spark, 60_000)
        result_df = (
            lookup_join(df, df.groupBy("key").count(), "key", how).groupBy("key").max()
        )
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_join_votes_uses_skew_join_for_hot_key(spark):
    with settings(spark, LARGE_TABLE_CONF | SKEW_JOIN_CONF):
        votes_df = create_skewed_df(spark, 60_000).toDF("ballot", "internal_id")
        result_df = join_votes(spark.range(200).toDF("proposal_id"), votes_df).agg(
            F.max("ballot")
        )
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_first_and_last_per_key_keep_null_values(spark):
    df = spark.createDataFrame(
        [(1, 7, "b"), (1, 2, None), (1, 9, "c")], "key int, pos int, value string"
    )
    assert_rows(first_per_key(df, ["key"], ["pos"], ["value"]), [(1, None)])
    assert_rows(
        last_per_key(df, ["key"], ["pos", "value"], ["pos", "value"]), [(1, 9, "c")]
    )


def test_sliced_window_splits_skewed_group_and_matches_standard_window(spark):
    df = create_skewed_df(spark, 6_000).withColumn(
        "value", when(col("id") % 7 > 0, F.hash("id") % 100)
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.sum("value").over(Window.partitionBy("key")),
    )
    window = SlicedWindow(["key"], [desc("id")])
    with settings(spark, LARGE_TABLE_CONF):
        sliced_df = window.slice(df)
    assert sliced_df.filter("key = 0").select(SLICE_COLUMN).distinct().count() >= 3
    result_df = window.add(
        sliced_df,
        total=sum_before("value"),
        peak=max_before("value"),
        whole=group_sum("value"),
    )
    assert_rows(result_df.drop(SLICE_COLUMN), expected_df)


def test_pagination_ends_at_first_page_not_matching_page_size(spark):
    crawls = [
        {0: 50, 1: 50, 2: 0},
        {0: 50, 1: 50},
        {0: 50, 2: 9},
        {1: 50, 2: 3},
        {0: 51, 1: 50},
        {-1: 7, 0: 50, 1: 4},
    ]
    page_sizes = [
        (campaign, *page)
        for campaign, pages in enumerate(crawls)
        for page in pages.items()
    ]
    assert_rows(
        compute_crawl_progress(
            spark.createDataFrame(page_sizes, "campaign_id bigint, page int, size int")
        ),
        [
            (0, 2, True, 0, 100),
            (1, 2, False, 0, 100),
            (2, 1, False, 1, 50),
            (3, 0, False, 2, 0),
            (4, 0, True, 1, 51),
            (5, 1, True, 0, 54),
        ],
    )


def test_participant_counts_use_page_and_slot_order_not_row_order(spark):
    rng = random.Random(3)
    person_ids = [None, *range(12)]
    ideas = [
        (
            campaign,
            page,
            slot,
            rng.choice(person_ids),
            [(person,) for person in rng.choices(person_ids, k=2)],
        )
        for campaign in range(40)
        for page in range(2)
        for slot in range(4)
    ]
    expected = []
    for campaign in range(40):
        authors, teams = zip(*(idea[3:] for idea in ideas if idea[0] == campaign))
        proposers = set(authors) - {None}
        coproposers = {
            p
            for n, team in enumerate(teams)
            for (p,) in team
            if p not in authors[: n + 1]
        } - {None}
        expected.append(
            (campaign, len(proposers), len(coproposers), len(proposers | coproposers))
        )
    rng.shuffle(ideas)
    shuffled_df = table(
        spark, "ideas", "campaign_id page slot author_id contributors", ideas
    )
    assert_rows(
        count_participants_by_role(aggregate_participation(shuffled_df)), expected
    )
