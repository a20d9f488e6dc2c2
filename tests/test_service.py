"""Tests for API downloads and merges, using a fake service that logs its calls to disk."""

import json
import time
import uuid
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from fundtally.errors import StrictModeError
from fundtally.plans.reports.baseline import innovation_baseline
from fundtally.plans.reports.health import health_check
from fundtally.plans.service import downloads
from fundtally.plans.service.campaigns import campaign_history, merge_campaign_documents
from fundtally.plans.service.downloads import (
    FAILED_REQUESTS,
    fetch_campaign_ideas,
    fetch_campaigns,
    fetch_fund_stats,
)
from fundtally.plans.service.ideas import (
    crawl_resume_points,
    decode_idea_pages,
    replace_campaign_ideas,
)
from fundtally.plans.service.refresh import refresh_tables_from_service
from fundtally.sinks.outputs import QUARANTINE, RESULT, OutputFolder
from fundtally.sources.documents import CAMPAIGN, GROUP, IDEAS
from fundtally.sources.request_log import RECENCY_COLUMNS, RESPONSES
from fundtally.sources.service import LiveService, RecordedService
from fundtally.sources.tables import read_table
from tests.example_fund import JSON_FILES
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    day,
    read_exported_files,
    get_latest_version,
    read_table_rows,
    settings,
    table,
)

CONNECTION_LOST = (None, None)


def make_page_response(size: int) -> tuple[int, str]:
    return 200, json.dumps(
        [
            {"id": n, "contributors": [{"id": 8}], "customFieldsByKey": {"a": 1}}
            for n in range(size)
        ]
    )


def page_path(campaign_id: int, page: int) -> str:
    return f"/v1/campaigns/{campaign_id}/ideas/{page}/50"


def make_challenge_map(spark, campaign_ids) -> dict:
    return {
        "challenge_map": table(
            spark, "challenge_map", "pos id", list(enumerate(campaign_ids))
        )
    }


def make_response_log(spark, endpoint: str, responses) -> dict:
    """Build an ``api_responses`` source from ``(campaign_id, page, day, status, body)`` tuples."""
    rows = [
        (n, endpoint, key, page, day(days), *response)
        for n, (key, page, days, *response) in enumerate(responses)
    ]
    columns = "response_id endpoint campaign_id page fetched_at status body"
    return {"api_responses": table(spark, "api_responses", columns, rows)}


class FakeService:
    """Fake API that returns each path's ``responses`` in order, then raises ``ConnectionError``."""

    def __init__(self, folder, responses: dict, seconds: float = 0, **limits):
        self.diary = call_log_dir = folder / f"diary-{uuid.uuid4().hex}"
        call_log_dir.mkdir()
        remaining = {path: list(queue) for path, queue in responses.items()}

        def fetch(path: str):
            start = time.monotonic()
            time.sleep(seconds)
            (call_log_dir / uuid.uuid4().hex).write_text(
                json.dumps([path, start, time.monotonic()])
            )
            status, body = (
                remaining[path].pop(0) if remaining.get(path) else CONNECTION_LOST
            )
            if status is None:
                raise ConnectionError(path)
            return status, body

        self.service = LiveService(fetch, first_pause_seconds=0, **limits)

    def calls(self) -> list:
        return [json.loads(entry.read_text()) for entry in self.diary.iterdir()]

    def calls_per_path(self) -> Counter:
        return Counter(path for path, *_ in self.calls())


@pytest.fixture
def fund_answers() -> dict:
    paths = {
        "/v1/campaign/10": "campaigns/campaign_id=10",
        "/v1/campaign/20": "campaigns/campaign_id=20",
        page_path(10, 0): "ideas/campaign_id=10/page=0",
        page_path(20, 0): "ideas/campaign_id=20/page=0",
        page_path(20, 1): "ideas/campaign_id=20/page=1",
        "/v1/campaigns/groups/1": "campaign_groups/group_id=1",
    }
    return {
        path: [(200, json.dumps(JSON_FILES[f"{folder}/body.json"]))]
        for path, folder in paths.items()
    }


def test_retries_connection_errors_and_refetches_only_failures_on_restart(
    spark, tmp_path
):
    responses = [
        [CONNECTION_LOST] * 15 + [(200, " {} ")],
        [CONNECTION_LOST] * 16 + [(200, "{}")],
        [(503, "{}"), (200, "{}")],
        [(200, "[]")],
    ]
    fake_api = FakeService(
        tmp_path, {f"/v1/campaign/{n}": queue for n, queue in enumerate(responses)}
    )
    source = make_challenge_map(spark, [0, 1, 2, 3, 3, None])
    assert_rows(
        fetch_campaigns(spark, source, tmp_path, fake_api.service).drop("response_id"),
        [
            (0, "ok", 16, 200, " {} "),
            (1, "unreachable", 16, None, None),
            (2, "refused", 1, 503, None),
            (3, "malformed", 1, 200, None),
        ],
    )
    assert sorted(fake_api.calls_per_path().values()) == [1, 1, 16, 16]
    failures = (
        get_latest_version(spark, tmp_path / "campaign_responses")
        .read(FAILED_REQUESTS)
        .select("path", "status")
    )
    assert_rows(
        failures,
        [("/v1/campaign/1", None), ("/v1/campaign/2", 503), ("/v1/campaign/3", 200)],
    )

    healthy_api = FakeService(
        tmp_path, {f"/v1/campaign/{n}": [(200, "{}")] for n in range(4)}
    )
    fetched = fetch_campaigns(spark, source, tmp_path, healthy_api.service, strict=True)
    assert_rows(
        fetched.select("campaign_id", "body"),
        [(0, " {} "), (1, "{}"), (2, "{}"), (3, "{}")],
    )
    assert healthy_api.calls_per_path() == {f"/v1/campaign/{n}": 1 for n in (1, 2, 3)}


def test_replay_allows_at_most_sixteen_attempts(spark):
    attempts = [(1, None, 0, *CONNECTION_LOST)] * 15 + [
        (2, None, 0, *CONNECTION_LOST)
    ] * 16
    attempts += [(1, None, 0, 200, "{}"), (2, None, 0, 200, "{}")]
    fetched = fetch_campaigns(
        spark,
        make_challenge_map(spark, [1, 2])
        | make_response_log(spark, "campaign", attempts),
    )
    assert_rows(
        fetched,
        [(1, "ok", 16, 31, 200, "{}"), (2, "unreachable", 16, None, None, None)],
    )


def test_concurrent_requests_stay_within_limit(spark, tmp_path):
    responses = {f"/v1/campaign/{n}": [(200, "{}")] for n in range(60)}
    fake_api = FakeService(
        tmp_path, responses, seconds=0.05, in_flight=3, keys_per_wave=30
    )
    assert (
        fetch_campaigns(
            spark, make_challenge_map(spark, range(60)), tmp_path, fake_api.service
        ).count()
        == 60
    )
    events = sorted(
        event for _, start, end in fake_api.calls() for event in ((start, 1), (end, -1))
    )
    assert len(events) == 120
    assert 1 < max(accumulate(delta for _, delta in events)) <= 3
    assert get_latest_version(spark, tmp_path / "campaign_responses").number == 2


def test_interrupted_crawl_resumes_at_first_unsaved_page(spark, tmp_path):
    pages = {
        page_path(1, n): [make_page_response(size)]
        for n, size in enumerate([50, 50, 50, 50, 7, 50])
    }
    pages |= {
        page_path(2, n): [make_page_response(size)]
        for n, size in enumerate([50, 0, 50])
    }
    source = make_challenge_map(spark, [1, 2])
    failing_api = FakeService(
        tmp_path, pages | {page_path(1, 3): [(500, "")]}, pages_per_wave=2
    )
    with pytest.raises(StrictModeError, match=f"{page_path(1, 3)}.*500"):
        fetch_campaign_ideas(spark, source, tmp_path, failing_api.service, strict=True)

    healthy_api = FakeService(tmp_path, pages)
    for _ in range(2):
        crawls = fetch_campaign_ideas(spark, source, tmp_path, healthy_api.service)
        assert_rows(crawls, [(1, "complete", 4, 207), (2, "complete", 1, 50)])
    assert healthy_api.calls_per_path() == {page_path(1, 3): 1, page_path(1, 4): 1}


@pytest.mark.parametrize(
    "refused", [range(600), range(0, 600, 25)], ids=["all", "some"]
)
def test_strict_download_fails_fast(spark, tmp_path, refused):
    fake_api = FakeService(
        tmp_path,
        {
            f"/v1/campaign/{n}": [(403 if n in refused else 200, "{}")]
            for n in range(600)
        },
        0.02,
    )
    with pytest.raises(StrictModeError, match="403"):
        fetch_campaigns(
            spark,
            make_challenge_map(spark, range(600)),
            tmp_path,
            fake_api.service,
            strict=True,
        )
    failed_at = min(
        end
        for path, _, end in fake_api.calls()
        if int(path.rpartition("/")[2]) in refused
    )
    assert sum(end >= failed_at for *_, end in fake_api.calls()) <= (
        10 if len(refused) == 600 else 30
    )


@pytest.mark.parametrize(
    "failure",
    [(403, "{}"), (200, "{"), CONNECTION_LOST],
    ids=["refused", "malformed", "unreachable"],
)
def test_strict_replay_saves_nothing_after_first_failure(spark, tmp_path, failure):
    def read_saved_ids():
        return (
            OutputFolder(spark, tmp_path / "campaign_responses")
            .read_appended(RESPONSES)
            .select("campaign_id")
        )

    responses = {
        5: (200, "{}"),
        4: (500, ""),
        3: (200, "{}"),
        2: failure,
        1: (200, "{}"),
    }
    log = make_response_log(
        spark,
        "campaign",
        [(key, None, 0, *response) for key, response in responses.items()],
    )
    with pytest.raises(StrictModeError, match="/v1/campaign/2"):
        fetch_campaigns(
            spark, make_challenge_map(spark, responses) | log, tmp_path, strict=True
        )
    assert_rows(read_saved_ids(), [(1,), (2,)])

    success_log = make_response_log(
        spark, "campaign", [(key, None, 0, 200, "{}") for key in responses]
    )
    assert (
        fetch_campaigns(
            spark,
            make_challenge_map(spark, responses) | success_log,
            tmp_path,
            strict=True,
        ).count()
        == 5
    )
    assert_rows(read_saved_ids(), [(1,), (2,), (2,), (3,), (4,), (5,)])


def test_strict_refresh_aborts_at_failed_page_and_publishes_nothing(spark, tmp_path):
    pages = [
        (1, 0, 0, *make_page_response(50)),
        (1, 1, 0, *make_page_response(2)),
        (1, 2, 0, 500, "never asked for"),
    ]
    pages += [
        (2, 0, 0, *make_page_response(50)),
        (2, 1, 0, 503, ""),
        (2, 2, 0, *make_page_response(1)),
        (3, 0, 0, *make_page_response(1)),
    ]
    documents = make_response_log(
        spark, "campaign", [(key, None, 0, 200, "{}") for key in (1, 2, 3)]
    )["api_responses"]
    source = make_challenge_map(spark, [1, 2, 3]) | {
        name: table(spark, name) for name in ("campaigns", "ideas")
    }
    source["crawl_responses"] = documents.union(
        make_response_log(spark, "ideas", pages)["api_responses"]
    )
    with pytest.raises(StrictModeError, match=f"{page_path(2, 1)}.*503"):
        refresh_tables_from_service(spark, source, tmp_path, strict=True)
    saved = OutputFolder(spark, tmp_path / "ideas_responses").read_appended(RESPONSES)
    assert_rows(saved.select(*IDEAS.keys), [(1, 0), (1, 1), (2, 0), (2, 1)])
    assert get_latest_version(spark, tmp_path) is None


def test_live_download_merges_into_saved_documents(spark, tmp_path):
    for responses in (
        {1: (200, '{"commentCount":4}'), 2: (200, "{")},
        {2: (200, '{"commentCount":5}')},
    ):
        fake_api = FakeService(
            tmp_path,
            {f"/v1/campaign/{n}": [response] for n, response in responses.items()},
        )
        fetch_campaigns(
            spark,
            make_challenge_map(spark, [1, 2, 3]),
            tmp_path / "fetched",
            fake_api.service,
        )
    saved = table(
        spark, "campaigns", "campaign_id comment_count fetched_at", [(1, 0, day(0))]
    )
    source = {"api_responses": tmp_path / "fetched", "campaigns": saved}
    merged = merge_campaign_documents(spark, source, tmp_path / "merged")
    assert_rows(
        merged.select("campaign_id", "comment_count", "action"),
        [(1, 4, "updated"), (2, 5, "inserted")],
    )
    assert_rows(
        get_latest_version(spark, tmp_path / "merged").read(QUARANTINE).select("body"),
        [("{",)],
    )
    log = read_table(spark, source, "api_responses")
    assert (
        log.dropna(subset=RECENCY_COLUMNS).select("response_id").distinct().count() == 3
    )


def test_live_refresh_replaces_whole_campaigns_and_is_resumable(spark, tmp_path):
    document = json.dumps(
        {"commentCount": 4, "stageStatistics": [{"label": "Archive", "ideaCount": 2}]}
    )
    ok_responses = {
        "/v1/campaign/1": (200, document),
        page_path(1, 0): make_page_response(50),
        page_path(1, 1): make_page_response(1),
    }
    ok_responses |= {
        page_path(2, 0): make_page_response(50),
        page_path(3, 0): make_page_response(0),
    }
    failed_responses = {
        "/v1/campaign/2": (500, "down"),
        page_path(2, 1): (200, "[{"),
        "/v1/campaign/3": CONNECTION_LOST,
    }
    source = make_challenge_map(spark, [1, 2, 3])
    saved_ideas = [(n, 0, 0, "Assess QA") for n in (2, 3, 9)]
    source["ideas"] = table(
        spark, "ideas", "campaign_id page slot stage_label", saved_ideas
    )
    saved_documents = [(2, 7, day(0)), (9, 1, day(0))]
    source["campaigns"] = table(
        spark, "campaigns", "campaign_id comment_count fetched_at", saved_documents
    )
    for expected_requests in (ok_responses | failed_responses, failed_responses):
        fake_api = FakeService(
            tmp_path,
            {
                path: [response]
                for path, response in (ok_responses | failed_responses).items()
            },
        )
        assert_rows(
            refresh_tables_from_service(spark, source, tmp_path, fake_api.service),
            [
                (1, 3, True, 4, True, 51, 0),
                (2, 3, False, 7, False, 1, 1),
                (3, 1, False, None, True, 0, 0),
            ],
        )
        assert fake_api.calls_per_path().keys() == expected_requests.keys()
        version = get_latest_version(spark, tmp_path)
        failures = version.read(FAILED_REQUESTS).select("path", "status")
        assert_rows(
            failures, [(path, status) for path, (status, _) in failed_responses.items()]
        )
        table_names = ("api_responses", "campaigns", "ideas")
        log, campaigns, ideas = (
            read_table(spark, version.path(""), name) for name in table_names
        )
        assert (
            log.dropna(subset=RECENCY_COLUMNS).select("response_id").distinct().count()
            == log.count()
            == 7
        )
        assert_rows(
            campaigns.select("campaign_id", "stage_statistics"),
            [(1, [("Archive", 2)]), (2, None), (9, None)],
        )
        details = ideas.select(
            "campaign_id", "contributors", "custom_fields"
        ).distinct()
        assert_rows(details, [(1, [(8,)], '{"a":1}'), (2, None, None), (9, None, None)])


def test_replayed_crawl_resumes_at_first_unsaved_page(spark, tmp_path):
    partial_log = make_response_log(
        spark,
        "ideas",
        [(1, 0, 0, *make_page_response(50)), (1, 2, 0, *make_page_response(9))],
    )
    assert_rows(
        fetch_campaign_ideas(spark, partial_log, tmp_path), [(1, "unreachable", 1, 50)]
    )
    complete_log = make_response_log(
        spark,
        "ideas",
        [
            (1, 0, 0, *make_page_response(1)),
            (1, 1, 0, *make_page_response(50)),
            (1, 2, 0, *make_page_response(3)),
        ],
    )
    assert_rows(
        fetch_campaign_ideas(spark, complete_log, tmp_path), [(1, "complete", 2, 103)]
    )


@pytest.mark.parametrize(
    "endpoint", [CAMPAIGN, IDEAS, GROUP], ids=lambda endpoint: endpoint.name
)
def test_log_replay_matches_live_download(spark, dirty, tmp_path, endpoint):
    responses = defaultdict(list)
    for row in sorted(
        read_table_rows(dirty, "api_responses"), key=lambda row: row["response_id"]
    ):
        keys = tuple(row[key] for key in endpoint.keys)
        if row["endpoint"] == endpoint.name and None not in keys:
            responses[endpoint.path_format % keys].append((row["status"], row["body"]))
    recorded_service = RecordedService(read_table(spark, dirty, "api_responses"))
    live_df, replayed_df = (
        downloads.download(
            service,
            endpoint,
            recorded_service.known_keys(endpoint),
            OutputFolder(spark, None),
            strict=False,
        )
        for service in (FakeService(tmp_path, responses).service, recorded_service)
    )
    assert_rows(replayed_df.drop(*RECENCY_COLUMNS), live_df.drop(*RECENCY_COLUMNS))


@pytest.mark.parametrize(
    ("fetching", "from_saved"),
    [
        (downloads.innovation_baseline_from_service, innovation_baseline),
        (downloads.health_check_from_service, health_check),
    ],
)
def test_report_from_service_matches_report_from_saved_documents(
    spark, fund, fund_answers, tmp_path, fetching, from_saved
):
    fetched = fetching(
        spark,
        fund,
        tmp_path / "fetched",
        FakeService(tmp_path, fund_answers).service,
        strict=True,
    )
    saved = from_saved(spark, fund, tmp_path / "saved")
    assert_rows(fetched.select(saved.columns), saved)
    assert read_exported_files(tmp_path / "fetched") == read_exported_files(
        tmp_path / "saved"
    )


def test_baseline_metrics_depending_on_failed_request_are_null(
    spark, fund, fund_answers, tmp_path
):
    fake_api = FakeService(
        tmp_path,
        fund_answers
        | {"/v1/campaign/20": [(404, "")], page_path(10, 0): [make_page_response(50)]},
    )
    assert_rows(
        downloads.innovation_baseline_from_service(
            spark, fund, tmp_path, fake_api.service
        ),
        [
            ("Alpha", 3, 6, 2, 4, None, None, None, None, None, "ok", "unreachable"),
            ("Beta", None, None, None, None, 1, 0, 1, 300, 0, "refused", "complete"),
        ],
    )


def test_fetches_totals_for_single_fund(spark, fund_answers, tmp_path):
    totals = fetch_fund_stats(
        spark, {}, tmp_path, FakeService(tmp_path, fund_answers).service, group_id=1
    )
    assert_rows(totals, [(1, "ok", 13, 8, 3, 5)])
    assert read_exported_files(tmp_path) == [
        "Total submissions: 13\nTotal archived: 8\nTotal insights: 3\nTotal active: 5\n"
    ]


def test_non_object_elements_in_group_document_do_not_affect_totals(spark):
    fund_json = (
        '{"campaigns":[{"stageStatistics":[{"label":"Archive","ideaCount":2}]}]}'
    )
    rows = [
        (n, "group", n, 200, body)
        for n, body in enumerate([f'[{fund_json}, 5, "x"]', f"[7, {fund_json}]", "[]"])
    ]
    log = table(
        spark, "api_responses", "response_id endpoint group_id status body", rows
    )
    totals = fetch_fund_stats(spark, {"api_responses": log}).select(
        "group_id", "outcome", "archived"
    )
    assert_rows(totals, [(0, "ok", 2), (1, "ok", 0), (2, "malformed", None)])


def test_stale_or_malformed_documents_do_not_overwrite_saved_documents(spark, tmp_path):
    saved = [(n, 9, 1, day(5)) for n in (1, 2, 3)]
    new_body = '{"commentCount":2}'
    responses = [
        (1, None, 5, 200, new_body),
        (2, None, 7, 200, "{}"),
        (2, None, 6, 200, new_body),
        (3, None, 9, 200, new_body[:-1]),
    ]
    responses += [
        (3, None, 9, 500, new_body),
        (4, None, 1, 200, new_body),
        (None, None, 1, 200, new_body),
    ]
    source = make_response_log(spark, "campaign", responses)
    source["campaigns"] = table(
        spark, "campaigns", "campaign_id group_id comment_count fetched_at", saved
    )

    merged = merge_campaign_documents(spark, source, tmp_path)
    assert_rows(
        merged.drop("stage_statistics"),
        [
            (*saved[0], "kept"),
            (2, 9, None, day(7), "updated"),
            (*saved[2], "kept"),
            (4, None, 2, day(1), "inserted"),
        ],
    )
    quarantined = (
        get_latest_version(spark, tmp_path)
        .read(QUARANTINE)
        .select("response_id", "reason")
    )
    assert_rows(quarantined, [(3, "malformed_body"), (6, "unknown_request")])
    assert_rows(
        merge_campaign_documents(spark, source, tmp_path).drop("action"),
        merged.drop("action"),
    )


def test_only_complete_crawls_replace_saved_ideas(spark, tmp_path):
    pages = [
        (1, 0, 0, *make_page_response(2)),
        (1, 1, 0, *make_page_response(5)),
        (2, 0, 0, *make_page_response(50)),
        (3, 0, 0, *make_page_response(0)),
    ]
    source = make_response_log(spark, "ideas", pages)
    saved = [(n, 0, 0, 1, day(n)) for n in (1, 2, 3)]
    source["ideas"] = table(
        spark, "ideas", "campaign_id page slot idea_id created_at", saved
    )
    for _ in range(2):
        replace_campaign_ideas(spark, source, tmp_path)
        assert_rows(
            get_latest_version(spark, tmp_path)
            .read(RESULT)
            .drop("page", "stage_label", "author_id"),
            [
                (1, 0, 0, [(8,)], '{"a":1}', None, True),
                (1, 1, 1, [(8,)], '{"a":1}', day(1), True),
                (2, 0, 1, None, None, day(2), False),
            ],
        )
    assert_rows(get_latest_version(spark, tmp_path).read("skipped_campaigns"), [(2, 1)])


def test_malformed_page_is_quarantined_and_earlier_response_is_used(spark, tmp_path):
    valid_body = '[null, {"id": 5, "contributors": [null, {}]}]'
    source = make_response_log(
        spark, "ideas", [(1, 4, 0, 200, valid_body), (1, 4, 1, 200, "{}")]
    )
    decoded = decode_idea_pages(spark, source, tmp_path).select(
        "page", "slot", "idea_id", "contributor_ids"
    )
    assert_rows(decoded, [(4, 0, None, None), (4, 1, 5, [None, None])])
    assert_rows(
        get_latest_version(spark, tmp_path)
        .read(QUARANTINE)
        .select("response_id", "body"),
        [(1, "{}")],
    )


def test_resume_points_list_pending_requests(spark, tmp_path):
    log = make_response_log(
        spark,
        "ideas",
        [
            (1, 0, 0, *make_page_response(3)),
            (2, 0, 0, *make_page_response(50)),
            (3, 1, 0, *make_page_response(1)),
        ],
    )
    resume_points = crawl_resume_points(
        spark, log | make_challenge_map(spark, [1, 2, 3, 4]), tmp_path
    )
    states = resume_points.select("campaign_id", "state")
    assert_rows(
        states, [(1, "complete"), (2, "stopped"), (3, "gap"), (4, "not_started")]
    )
    requests = get_latest_version(spark, tmp_path).read("open_requests").select("path")
    assert_rows(requests, [(page_path(2, 1),), (page_path(3, 0),), (page_path(4, 0),)])


def test_history_of_frequently_polled_campaign_spans_partitions(spark):
    comment_counts = [None] * 70 + [4] + [None] * 29
    polls = [
        (1, None, n, 200, json.dumps({"commentCount": count}))
        for n, count in enumerate(comment_counts)
    ]
    with settings(spark, LARGE_TABLE_CONF):
        history = campaign_history(
            spark,
            make_response_log(
                spark, "campaign", [(1, None, 30, 200, '{"commentCount":1}'), *polls]
            ),
        )
    assert_rows(
        history.select("valid_from", "valid_to", "comments", "fetches"),
        [
            (day(0), day(70), None, 70),
            (day(70), day(71), 4, 1),
            (day(71), None, None, 29),
        ],
    )
