"""Test the analysis and audit jobs against hand-computed results on a small fund dataset."""

import json

import pytest

from fundtally.jobs import JOBS
from tests.support import NAN, assert_rows, day, table

QA = "Assess QA"
VOTE = "Governance phase"
ARCHIVE = "Archive"


def make_requested_funds_json(amount) -> str:
    return json.dumps({"requested_funds": amount})


def make_fund_json(archived_count: int) -> str:
    return json.dumps(
        [
            {
                "campaigns": [
                    {
                        "id": 1,
                        "stageStatistics": [
                            {"label": ARCHIVE, "ideaCount": archived_count}
                        ],
                    }
                ]
            }
        ]
    )


def make_fund_response(archived_count: int) -> list:
    return [([(1, [(ARCHIVE, archived_count)])],)]


ROWS = {
    "assessments proposal_id idea_title challenge assessor_id impact feasibility": [
        (1, "One", "A", 70, 5.0, 3.0),
        (1, "One", "A", 80, 2.0, NAN),
        (1, "One", "A", 80, 2.0, NAN),
        (1, "One", "a", 90, 3.0, 3.0),
        (2, "Two", "A", 80, 1.0, None),
        (2, None, "A", 71, 1.0, None),
        (3, "Three", "A", 90, 6.0, None),
        (9, "Nine", None, None, None, None),
    ],
    "proposals proposal_id challenge rating": [
        (1, "A", 3.1),
        (2, "A", 4.0),
        (3, "A", 5.0),
        (4, "B", 3.2),
        (5, "A", NAN),
        (5, "A", NAN),
        (None, "A", 0.5),
    ],
    "withdrawals proposal_id": [(3,), (3,), (8,)],
    "voting_results internal_id status meets_approval_threshold": [
        (1, "FUNDED", "YES"),
        (1, "NOT_FUNDED", "YES"),
        (2, "NOT_FUNDED", "YES"),
        (3, "FUNDED", None),
        (5, "funded", "NO"),
    ],
    "entities row_no proposal_id": [(1, 1), (2, 4), (3, None)],
    "challenge_map pos id title group_id": [
        (1, 10, "A", 1),
        (2, 20, "B", 1),
        (3, 40, "A", 2),
    ],
    "proposal_catalog pos id category": [
        (1, 1, 10),
        (2, 4, 50),
        (3, 4, 20),
        (4, 9, 20),
    ],
    "campaigns campaign_id group_id stage_statistics": [
        (10, 1, [(QA, 9), (QA, 3), (ARCHIVE, 2)]),
        (20, 1, [(QA, 1)]),
        (30, 2, None),
    ],
    "campaign_groups group_id response fetched_at": [
        (1, make_fund_response(5), day(5)),
        (2, [], day(5)),
    ],
    "ideas campaign_id page slot idea_id stage_label author_id contributors custom_fields created_at": [
        (10, 0, 0, 1, QA, 70, [(71,)], make_requested_funds_json(100), day(1)),
        (10, 0, 1, 2, QA, 71, [(70,), (72,)], make_requested_funds_json("300"), day(2)),
        (10, 0, 2, 1, QA, 70, None, make_requested_funds_json("1,000"), day(1)),
        (10, 1, 0, 3, VOTE, 70, [], make_requested_funds_json(400), day(3)),
        (20, 0, 0, 4, QA, 72, [(73,), None], None, day(4)),
        (30, 0, 0, 6, ARCHIVE, 70, [(74,)], make_requested_funds_json(7), day(9)),
    ],
    "api_responses response_id endpoint campaign_id group_id page fetched_at status body": [
        (
            1,
            "ideas",
            10,
            None,
            0,
            day(2),
            200,
            json.dumps([{"id": 1, "stageLabel": ARCHIVE}, {"id": 77}]),
        ),
        (
            2,
            "ideas",
            10,
            None,
            3,
            day(1),
            200,
            json.dumps([{"id": 1, "stageLabel": VOTE}, {"id": 2}]),
        ),
        (3, "group", None, 1, None, day(5), 200, make_fund_json(6)),
        (4, "group", None, 2, None, day(6), 200, make_fund_json(7)),
        (5, "group", None, 3, None, day(1), 200, make_fund_json(8)),
        (6, "group", None, 3, None, day(2), 200, "[]"),
    ],
}

EXPECTED = {
    "fund_criteria_rollup": [
        ("challenge", 1, "A", 5, 2, 3, 2.0),
        ("challenge", None, "a", 1, 1, 1, 3.0),
        ("fund", 1, None, 5, 2, 3, 2.0),
        ("fund", None, None, 1, 1, 1, 3.0),
        ("all", None, None, 6, 2, 4, 13 / 6),
    ],
    "challenge_funnel": [(10, 3, 3, 2, 2, 1), (20, 1, 0, 0, 0, 0), (30, 1, 0, 0, 0, 0)],
    "funded_ask_by_campaign": [(10, 3, 2, 800, 500, 0.625), (20, 1, 0, 0, 0, None)],
    "funding_rate_by_rating": [
        (5.0, 1, 0, 1, 1.0, 1.0),
        (4.0, 1, 1, 0, 0.0, 0.5),
        (3.0, 2, 2, 1, 0.5, 0.5),
        (None, 2, 0, 0, 0.0, None),
    ],
    "passed_over_proposals": [("A", 2, 4.0, 1, 2)],
    "withdrawal_effect": [("A", 6, 1, 1, 5.0, None), ("B", 1, 0, 0, None, None)],
    "review_coverage": [("A", 3, 1, 2, 4, 3), ("B", 1, 1, 1, 3, 0)],
    "rating_quartiles": [
        ("A", 5, 1.0, 2.0, 2.0, 1.5**0.5),
        ("a", 1, 3.0, 3.0, 3.0, None),
    ],
    "assessor_profiles": [
        (70, 1, 4.0, 1, 4.0, 2.5, 1.5),
        (71, 1, 1.0, 1, 1.0, 1.0, 0.0),
        (80, 2, 1.5, 2, 1.5, 2.25, 0.75),
        (90, 2, 4.5, 1, 3.0, 3.0, 0.0),
    ],
    "assessor_agreement": [("A", "impact", 3, 1 / 3, 2.0)],
    "fund_participation": [(1, day(1), 3, 4, 4, 0, 1), (2, day(9), 1, 2, 1, 1, 0)],
    "proposer_track_record": [
        (1, 70, 0, 0, 0),
        (2, 71, 0, 0, 0),
        (3, 70, 1, 1, 100),
        (4, 72, 0, 0, 0),
        (6, 70, 2, 2, 500),
    ],
    "top_askers_by_fund": [(1, 1, 71, 1, 300, 0.75), (1, 2, 70, 1, 100, 0.25)],
    "campaign_overlap": [(10, 20, 1, 1, 0.25)],
    "campaign_idea_counts": [
        (10, 0, 3, 3, 1, 1),
        (20, 0, 1, 1, 0, 0),
        (30, 0, 1, 0, 0, 0),
    ],
    "invalid_funding_requests": [(10, 0, 2, 1, "unreadable"), (20, 0, 0, 4, "missing")],
    "input_quality_report": [
        (name, check, checked, failed)
        for name, checked, failures in [
            (
                "assessments",
                8,
                dict(
                    null_id=0,
                    repeated_row=1,
                    null_challenge=1,
                    missing_rating=8,
                    off_scale=1,
                ),
            ),
            (
                "proposals",
                7,
                dict(
                    null_id=1,
                    repeated_row=1,
                    null_challenge=0,
                    missing_rating=2,
                    off_scale=1,
                ),
            ),
            ("withdrawals", 3, dict(null_id=0, repeated_row=1)),
            ("voting_results", 5, dict(null_id=0, repeated_row=0, unknown_flag=2)),
        ]
        for check, failed in failures.items()
    ],
    "lookup_conflicts": [
        ("title_to_id", "A", 2, 2, "10", "40"),
        ("id_to_category", "4", 2, 2, "50", "20"),
    ],
    "dangling_references": [
        ("assessments.proposal_id", 9, 1),
        ("withdrawals.proposal_id", 8, 1),
        ("proposal_catalog.category", 50, 1),
        ("challenge_map.id", 40, 1),
    ],
    "score_sheet_reconciliation": [
        (1, 3.1, 2.75, 4, "agrees"),
        (2, 4.0, 1.0, 2, "differs"),
        (3, 5.0, 6.0, 1, "differs"),
        (4, 3.2, None, 0, "sheet_only"),
        (5, None, None, 0, "unrated"),
        (9, None, None, 0, "unrated"),
    ],
    "stage_count_reconciliation": [
        (10, ARCHIVE, 2, 0, 2, True),
        (10, VOTE, 0, 1, -1, True),
        (30, ARCHIVE, 0, 1, -1, True),
    ],
    "vote_anomalies": [(1, 2, 1, False, False, True), (3, 1, 1, True, True, False)],
    "challenge_label_mismatches": [("A", "a", 1, 1), ("B", None, 1, 1)],
    "self_reviews": [(1, 70, "author", 1, 4.0, 7 / 3), (2, 71, "author", 1, 1.0, 1.0)],
    "fund_total_reconciliation": [(1, "archived", 5, 2, 3), (1, "active", 0, 4, -4)],
    "idea_stage_changes": [(QA, ARCHIVE, 1), (QA, None, 1)],
    "proposal_mean_ratings": [
        (1, "One", "A", 3, 3, 2.67),
        (1, "One", "a", 1, 1, 3.0),
        (2, "Two", "A", 1, 1, 1.0),
    ],
    "unmatched_entities": [
        (2, 4, 50, "challenge_not_found"),
        (3, None, None, "proposal_not_found"),
    ],
    "participant_roles": [
        (10, 70, 2, 1, True, False),
        (10, 71, 1, 1, True, True),
        (10, 72, 0, 1, False, True),
        (20, 72, 1, 0, True, False),
        (20, 73, 0, 1, False, True),
    ],
    "merge_group_documents": [
        (1, make_fund_response(5), day(5), "kept"),
        (2, make_fund_response(7), day(6), "updated"),
        (3, make_fund_response(8), day(1), "inserted"),
    ],
}


@pytest.fixture(scope="module")
def tiny(spark) -> dict:
    table_specs = (spec.split(" ", 1) for spec in ROWS)
    return {
        name: table(spark, name, columns, ROWS[f"{name} {columns}"]).coalesce(1)
        for name, columns in table_specs
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tiny, name):
    assert_rows(JOBS[name](spark, tiny), EXPECTED[name])


def test_huge_rating_does_not_cause_precision_loss_in_peer_means(spark, tiny):
    assessments_df = table(
        spark,
        "assessments",
        "proposal_id assessor_id impact",
        [(1, 70, 1e18), (1, 80, 4.0)],
    )
    source = tiny | {"assessments": assessments_df}
    assert_rows(JOBS["self_reviews"](spark, source).select("others_score"), [(4.0,)])
    assert_rows(
        JOBS["assessor_profiles"](spark, source).select("assessor_id", "peer_mean"),
        [(70, 4.0), (80, 1e18)],
    )


def test_top_fraction_curve_handles_ties_rounding_and_empty_top_k(spark):
    ratings_by_challenge = {
        "tied": [5.0, *[4.0] * 6, *[2.0] * 18],
        "small": [3.0, 2.0, 1.0, 1.0, 1.0],
        "unrated": [4.5, 3.5, NAN, *[None] * 7],
        "lone": [5.0],
    }
    rows = [
        (1, challenge, rating)
        for challenge, ratings in ratings_by_challenge.items()
        for rating in ratings
    ]
    rows += [(2, "tied", 9.0), (2, "withdrawn", 5.0), (1, None, 5.0)]
    source = {
        "proposals": table(spark, "proposals", "proposal_id challenge rating", rows),
        "withdrawals": table(spark, "withdrawals", "proposal_id", [(2,)]),
    }
    empty_stats = (0, 0, None, None)
    # (k, rated count, mean rating, minimum rating) for the top 5, 10, 20 and 50 percent. k is rounded half to even.
    expected = {
        "tied": [
            (1, 1, 5.0, 5.0),
            (2, 2, 4.5, 4.0),
            (5, 5, 4.2, 4.0),
            (12, 12, 3.25, 2.0),
        ],
        "small": [empty_stats, empty_stats, (1, 1, 3.0, 3.0), (2, 2, 2.5, 2.0)],
        "unrated": [empty_stats, (1, 1, 4.5, 4.5), (2, 2, 4.0, 3.5), (5, 2, 4.0, 3.5)],
        "lone": [empty_stats] * 4,
    }
    assert_rows(
        JOBS["top_fraction_curve"](spark, source),
        [
            (challenge, percent, *stats)
            for challenge, curve in expected.items()
            for percent, stats in zip((5, 10, 20, 50), curve)
        ],
    )
