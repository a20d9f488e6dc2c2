"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from fundtally.plans.analyses.funds import top_askers_by_fund
from fundtally.plans.audits.ideas import invalid_funding_requests
from fundtally.plans.reports.criteria import average_criteria
from fundtally.plans.reports.funded import summarize_funded
from fundtally.plans.reports.stages import campaign_stage_counts, aggregate_fund_stages
from fundtally.plans.reports.top_proposals import summarize_top_ratings
from fundtally.plans.service.ideas import extract_ideas
from fundtally.sources import uploads
from fundtally.sources.documents import CAMPAIGN
from fundtally.sources.service import RecordedService
from fundtally.sources.tables import read_table
from tests.support import LARGE_TABLE_CONF, get_physical_plan, settings


@pytest.fixture
def read(spark, small):
    with settings(spark, LARGE_TABLE_CONF):
        yield lambda name: read_table(spark, small, name)


def count_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_criteria_report_scans_each_table_once_and_prunes_note_column(read):
    plan = get_physical_plan(average_criteria(read("assessments"), read("withdrawals")))
    assert count_operators(plan, "Scan") == 2
    assert not re.search(r"\bnote\b|Broadcast", plan)


def test_funded_filter_is_pushed_down(read):
    plan = get_physical_plan(
        summarize_funded(read("proposals"), read("voting_results"))
    )
    assert re.search(r"PushedFilters:.*status,FUNDED", plan)
    assert "struct<internal_id:bigint,status:string>" in plan


def test_stage_filter_is_pushed_down(spark, small):
    assert re.search(
        r"PushedFilters:.*stage_label,Assess QA",
        get_physical_plan(invalid_funding_requests(spark, small)),
    )


def test_top_rating_means_share_single_sort_of_distinct_ratings(read):
    plan = get_physical_plan(
        summarize_top_ratings(read("proposals"), keep_small_groups=True)
    )
    assert (
        len(
            re.findall(
                r"^Arguments: \[_slice#\d+ ASC.*value#\d+ DESC NULLS LAST\], false",
                plan,
                re.MULTILINE,
            )
        )
        == 1
    )


def test_stage_counts_do_not_shuffle(spark, small, read):
    for counts_df in (
        aggregate_fund_stages(read("campaign_groups")),
        campaign_stage_counts(spark, small),
    ):
        assert count_operators(get_physical_plan(counts_df), "Exchange") == 0


def test_window_group_limit_applies_before_and_after_shuffle(spark, small, read):
    service = RecordedService(read("api_responses"))
    (responses_df,) = service.respond(CAMPAIGN, service.known_keys(CAMPAIGN))
    for limited_df in (responses_df, top_askers_by_fund(spark, small)):
        assert count_operators(get_physical_plan(limited_df), "WindowGroupLimit") == 2


def test_pages_and_files_are_parsed_only_once(read):
    assert (
        get_physical_plan(extract_ideas(read("api_responses"))).count(
            "from_json(ArrayType(ArrayType"
        )
        == 1
    )
    records_df = uploads.select_with_validation_columns(
        uploads.parse_typed_records(read("upload_files"), "proposals"), "rating"
    )
    assert get_physical_plan(records_df).count("regexp_extract_all(content") == 1
