"""Test the upload jobs against a row-by-row reference implementation using Python's csv and json modules."""

import json
import re
from collections import defaultdict
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.sql.functions import col

from fundtally.functions.csv_text import MISSING_VALUES
from fundtally.plans.uploads.deliveries import (
    assign_challenges_to_files,
    criteria_score_from_files,
)
from fundtally.plans.uploads.headers import check_upload_headers
from fundtally.plans.uploads.loads import (
    load_assessment_files,
    load_lookup_files,
    load_voting_files,
)
from fundtally.plans.uploads.merges import (
    REGISTER,
    merge_proposal_scores,
    merge_withdrawals,
)
from fundtally.schemas import SHEET_TABLES, TABLES
from fundtally.sinks.outputs import QUARANTINE, RESULT, OutputFolder
from fundtally.sources import uploads
from tests.support import (
    assert_rows,
    day,
    read_exported_files,
    parse_csv,
    get_latest_version,
    read_table_rows,
    table,
)

COLUMNS = "file_id delivery_id kind received_at content"
REVIEW_HEADER = ",".join(TABLES["assessments"].required_headers)
TYPE_PARSERS = {
    "bigint": (r"[+-]?\d{1,18}", int),
    "double": (r"[+-]?\d+(\.\d+)?", float),
    "string": (r"(?s).*", str),
}

# Synthetic test files with deliberately malformed content.
EDGE_CASE_FILES = [
    ("assessments", ""),
    (
        "assessments",
        f'{REVIEW_HEADER}\n1,T,"A\r\n",4\n\n1,T,A,4,5,5,5\n2,T,A,four\n,T,A,1\n{"9" * 20},T,A,2\n""\n3,,B',
    ),
    ("withdrawals", "Reason,proposal_id\nno id,NA\n"),
    ("proposals", "Rating Given,proposal_id,Challenge\n2,1,Old\n,1,\n9,,None\n"),
    (
        "voting_results",
        "\N{BOM}status,internal_id,meets_approval_threshold\r\n FUNDED ,x\r\nfunded,5",
    ),
    (
        "entities",
        'Challenge,proposal_id,"a\nb"\nold,1,"x,y"\nold,one\nold,2,1,1\nold,2\nold,3',
    ),
    ("entities", "proposal_id"),
    ("proposal_catalog", '[{"id":1,"category":6}]'),
    (
        "proposal_catalog",
        '[{"id":1,"category":5},{"id":1,"category":6},{"id":2},{"id":3,"category":6}]',
    ),
    ("proposal_catalog", '[{"id":1,"category":6}] trailing'),
    (
        "challenge_map",
        '[{"id":5,"title":"Five"},{"id":6},{"id":6,"title":"Six"},{"title":"No id"}]',
    ),
]


@pytest.fixture(scope="module")
def files(medium) -> list[dict]:
    edge_cases = [
        dict(zip(COLUMNS.split(), (-100 + n, -1, kind, day(0), text)))
        for n, (kind, text) in enumerate(EDGE_CASE_FILES)
    ]
    return sorted(
        read_table_rows(medium, "upload_files") + edge_cases,
        key=lambda file: (file["received_at"], file["file_id"]),
    )


@pytest.fixture
def source(spark, dirty, files, monkeypatch) -> dict:
    monkeypatch.setattr(uploads, "RECORDS_PER_CHUNK", 7)
    upload_files = table(
        spark,
        "upload_files",
        COLUMNS,
        [[file[c] for c in COLUMNS.split()] for file in files],
    )
    return {"upload_files": upload_files} | {
        name: dirty / f"{name}.parquet" for name in ("proposals", "withdrawals")
    }


def parse_raw_records(files, kind):
    """Yield (file, record number, fields), skipping files missing required headers and records with extra fields."""
    for file in files:
        header, *records = parse_csv(file["content"]) or [[]]
        if file["kind"] == kind and set(TABLES[kind].required_headers) <= set(header):
            for record_no, record in enumerate(records, 1):
                if len(record) <= len(header):
                    non_null = {
                        name: text
                        for name, text in zip(header, record)
                        if text not in MISSING_VALUES
                    }
                    yield file, record_no, dict.fromkeys(header) | non_null


def parse_valid_records(files, kind, *extra_columns):
    spec = TABLES[kind]
    for file, record_no, fields in parse_raw_records(files, kind):
        raw_values = [
            (fields.get(spec.header(column)), *TYPE_PARSERS[spec.types[column]])
            for column in (*spec.required, *extra_columns)
        ]
        if all(
            text is None or re.fullmatch(pattern, text)
            for text, pattern, _ in raw_values
        ):
            yield file, record_no, [
                None if text is None else convert(text)
                for text, _, convert in raw_values
            ]


def get_latest_list_records(files, delivery_id, kind) -> list[dict]:
    for file in sorted(files, key=lambda file: -file["file_id"]):
        if (file["delivery_id"], file["kind"]) == (delivery_id, kind):
            try:
                entries = json.loads(file["content"])
            except ValueError:
                continue
            if isinstance(entries, list):
                return entries
    return []


def mean(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) / len(non_null) if non_null else None


def test_load_assessment_files(spark, source, files, tmp_path):
    loaded_df = load_assessment_files(spark, source, tmp_path)
    assert_rows(
        loaded_df,
        [
            (file["file_id"], n, *values)
            for file, n, values in parse_valid_records(files, "assessments")
        ],
    )
    assert_rows(
        get_latest_version(spark, tmp_path).read(QUARANTINE).filter("file_id < 0"),
        [
            (-100, 0, "missing_columns", REVIEW_HEADER.replace(",", ", ")),
            (-99, 2, "surplus_fields", "1,T,A,4,5,5,5"),
            (-99, 3, "invalid_impact", "2,T,A,four"),
            (-99, 5, "invalid_proposal_id", f"{'9' * 20},T,A,2"),
        ],
    )


def test_load_voting_files(spark, source, files):
    records = parse_valid_records(files, "voting_results", "proposal_id")
    expected = [
        (file["file_id"], n, internal_id, chain_id, *flags)
        for file, n, (internal_id, *flags, chain_id) in records
    ]
    assert_rows(load_voting_files(spark, source), expected)


def test_failed_load_resumes_without_missing_or_duplicate_rows(
    spark, source, tmp_path, monkeypatch
):
    fails_in_second_batch = Mock(
        wraps=uploads.rejected, side_effect=[DEFAULT, RuntimeError("stopped")]
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(uploads, "rejected", fails_in_second_batch)
        load_voting_files(spark, source, tmp_path / "stopped", batches=3)
    assert get_latest_version(spark, tmp_path / "stopped").number == 1

    resumed_df = load_voting_files(spark, source, tmp_path / "stopped", batches=2)
    assert_rows(resumed_df, load_voting_files(spark, source, tmp_path / "whole"))
    assert_rows(
        *(
            OutputFolder(spark, tmp_path / run).read_appended(QUARANTINE)
            for run in ("stopped", "whole")
        )
    )


def test_lookup_load_is_idempotent_and_quarantines_malformed_files(
    spark, source, tmp_path
):
    load_lookup_files(
        spark, {"upload_files": source["upload_files"].filter("file_id < 0")}, tmp_path
    )
    first_version = get_latest_version(spark, tmp_path)
    assert_rows(
        first_version.read(QUARANTINE), [(-91, 0, "no_json_array", "proposal_catalog")]
    )
    assert_rows(
        first_version.read("challenge_map").drop("file_id"),
        [
            (0, 5, "Five", True),
            (1, 6, None, True),
            (2, 6, "Six", False),
            (3, None, "No id", False),
        ],
    )
    assert_rows(
        load_lookup_files(spark, source, tmp_path), load_lookup_files(spark, source)
    )


def test_check_upload_headers(spark, source, files):
    def build_expected_row(file):
        header, *records = parse_csv(file["content"]) or [[]]
        required = TABLES[file["kind"]].required_headers
        dedup_keys = ("delivery_id", "kind", "content")
        original_id = min(
            other["file_id"]
            for other in files
            if all(other[key] == file[key] for key in dedup_keys)
        )
        return (
            file["file_id"],
            file["kind"],
            [name for name in required if name not in header],
            [name for name in header if name not in required],
            len(records),
            sum(len(record) != len(header) for record in records),
            None if original_id == file["file_id"] else original_id,
        )

    expected = [
        build_expected_row(file) for file in files if file["kind"] in SHEET_TABLES
    ]
    assert_rows(check_upload_headers(spark, source), expected)


def test_merge_proposal_scores(spark, source, files, dirty, tmp_path):
    existing_rows = [tuple(row.values()) for row in read_table_rows(dirty, "proposals")]
    upserts = {
        values[0]: values
        for _, _, values in parse_valid_records(files, "proposals")
        if values[0] is not None
    }
    existing_ids = {row[0] for row in existing_rows}
    expected = [(*row, "kept") for row in existing_rows if row[0] not in upserts]
    expected += [
        (*row, "updated" if key in existing_ids else "inserted")
        for key, row in upserts.items()
    ]

    assert_rows(merge_proposal_scores(spark, source, tmp_path), expected)
    quarantined_df = (
        get_latest_version(spark, tmp_path).read(QUARANTINE).filter("file_id < 0")
    )
    assert_rows(quarantined_df, [(-97, 3, "missing_proposal_id", "9,,None")])
    assert_rows(
        merge_proposal_scores(spark, source, tmp_path).drop("action"),
        [row[:-1] for row in expected],
    )


def test_merge_withdrawals(spark, source, files, dirty, tmp_path):
    times_by_proposal = defaultdict(list)
    for withdrawal in read_table_rows(dirty, "withdrawals"):
        times_by_proposal[withdrawal["proposal_id"]].append(withdrawal["withdrawn_at"])
    expected = {
        key: (min(filter(None, times), default=None), None)
        for key, times in times_by_proposal.items()
    }
    for file, _, (key,) in parse_valid_records(files, "withdrawals"):
        expected.setdefault(key, (file["received_at"], file["file_id"]))

    for _ in range(2):
        merged_df = merge_withdrawals(spark, source, tmp_path)
        assert_rows(
            merged_df,
            [(key, *entry) for key, entry in expected.items() if key is not None],
        )
    assert get_latest_version(spark, tmp_path).read(REGISTER).isEmpty()


def test_assign_challenges_to_files(spark, source, files, tmp_path):
    def find_by_id(entries, key):
        return next(
            (entry for entry in entries if key is not None and entry.get("id") == key),
            {},
        )

    expected, exports = [], defaultdict(list)
    for file, record_no, fields in parse_raw_records(files, "entities"):
        key = (
            int(fields["proposal_id"])
            if (fields["proposal_id"] or "").isdigit()
            else None
        )
        category = find_by_id(
            get_latest_list_records(files, file["delivery_id"], "proposal_catalog"), key
        ).get("category")
        fields["Challenge"] = (
            find_by_id(
                get_latest_list_records(files, file["delivery_id"], "challenge_map"),
                category,
            ).get("title")
            or ""
        )
        expected.append(
            (
                file["file_id"],
                record_no,
                fields["Challenge"],
                list(fields),
                list(fields.values()),
            )
        )
        exports[file["file_id"], *fields].append(
            [text or "" for text in fields.values()]
        )

    assert_rows(assign_challenges_to_files(spark, source, tmp_path), expected)
    for (file_id, *header), records in exports.items():
        assert [
            parse_csv(text)
            for text in read_exported_files(tmp_path, f"file_id={file_id}")
        ] == [[header, *records]]
    assert read_exported_files(tmp_path, "file_id=-94") == ["proposal_id,Challenge\n"]

    def read_edge_case_rows(name):
        return (
            get_latest_version(spark, tmp_path)
            .read(name)
            .filter("file_id < 0")
            .select("file_id", "record_no", "reason")
        )

    assert_rows(
        read_edge_case_rows("misses"),
        [(-95, 2, "proposal_not_found"), (-95, 4, "challenge_not_found")],
    )
    assert_rows(
        read_edge_case_rows(QUARANTINE),
        [(-95, 3, "surplus_fields"), (-91, 0, "no_json_array")],
    )


def test_criteria_report_per_delivery(spark, source, files, tmp_path):
    withdrawn = {
        (file["delivery_id"], key)
        for file, _, (key,) in parse_valid_records(files, "withdrawals")
    }
    groups = defaultdict(lambda: defaultdict(list))
    for file, _, (key, title, challenge, *ratings) in parse_valid_records(
        files, "assessments"
    ):
        if challenge is not None and (file["delivery_id"], key) not in withdrawn:
            groups[file["delivery_id"], challenge][key, title].append(
                [mean(ratings), *ratings]
            )
    by_review, by_proposal = [], []
    for group, proposals in groups.items():
        by_review.append(
            (
                *group,
                *map(
                    mean,
                    zip(
                        *(
                            review
                            for reviews in proposals.values()
                            for review in reviews
                        )
                    ),
                ),
            )
        )
        valid_proposal_reviews = (
            reviews for proposal, reviews in proposals.items() if None not in proposal
        )
        by_proposal.append(
            (
                *group,
                mean(
                    mean(review[0] for review in reviews)
                    for reviews in valid_proposal_reviews
                ),
            )
        )

    # The expected means are unrounded, so allow an error of 0.005 for values rounded once and 0.01 for twice.
    report_df = criteria_score_from_files(spark, source, tmp_path)
    assert_rows(report_df.drop("avg_overall"), by_review, tolerance=0.005 + 1e-9)
    assert_rows(
        report_df.select("delivery_id", "challenge", "avg_overall"),
        by_proposal,
        tolerance=0.01,
    )
    (report_csv,) = read_exported_files(tmp_path, "delivery_id=-1")
    assert parse_csv(report_csv)[:2] == [
        ["", "A\r\n", "B"],
        ["AVG Overall Score", "4.0", ""],
    ]
    delivery_ids = {
        file["delivery_id"]
        for file in files
        if file["kind"] in ("assessments", "withdrawals")
    }
    assert [path.name for path in tmp_path.glob("v*/export/*/[!.]*")] == [
        "report.csv"
    ] * len(delivery_ids)


def test_restart_skips_processed_deliveries(spark, source, tmp_path):
    in_first_run = col("delivery_id") < 10
    criteria_score_from_files(
        spark, {"upload_files": source["upload_files"].filter(in_first_run)}, tmp_path
    )
    resumed_df = criteria_score_from_files(spark, source, tmp_path)
    assert (
        get_latest_version(spark, tmp_path).read(RESULT).filter(in_first_run).isEmpty()
    )
    assert_rows(resumed_df, criteria_score_from_files(spark, source))
