"""Test atomic loading of deliveries. The files defined here are synthetic, and some are deliberately malformed."""

import json
from collections import defaultdict

import pytest

from fundtally.errors import StrictModeError
from fundtally.plans.uploads.whole_deliveries import (
    BROKEN_FILES,
    LATE_FILES,
    load_whole_deliveries,
)
from fundtally.schemas import LOOKUP_TABLES, SHEET_TABLES, TABLES
from fundtally.sinks.outputs import QUARANTINE, OutputFolder, Version
from fundtally.sources.uploads import with_file_errors
from tests.event_log import logged_work
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    parse_csv,
    get_latest_version,
    read_table_rows,
    settings,
    table,
)

FILE_KINDS = (*SHEET_TABLES, *LOOKUP_TABLES)
VALID_FILES = [
    (
        1,
        1,
        "proposals",
        'Rating Given,by,proposal_id,Challenge\rfour,Ann,1,"A\rB"\r\r2,,2,A,surplus\r3.5,NA,3',
    ),
    (2, 1, "challenge_map", '[{"id": 5, "title": "Five"}, null, 7]'),
    (3, 1, "withdrawals", "proposal_id"),
    (4, 2, "withdrawals", "proposal_id\n8\n8\n"),
]
TRUNCATED_FILE = (5, 2, "entities", 'proposal_id,note\n1,"a\n2,b\n')


def make_upload_tables(spark, rows) -> dict:
    return {
        "upload_files": table(
            spark, "upload_files", "file_id delivery_id kind content", rows
        ).coalesce(2)
    }


def inspect_file_reference(kind: str, content: str) -> tuple[str | None, int, int]:
    """Return a file's expected (error, valid count, rejected count), using Python's csv and json modules."""
    if kind in SHEET_TABLES:
        header, *records = parse_csv(content) or [[]]
        if parse_csv(f"{content}\nend")[-1] != ["end"]:
            return "unclosed_quote", 0, 0
        num_rejected = sum(len(record) > len(header) for record in records)
        has_required_headers = set(TABLES[kind].required_headers) <= set(header)
        return (
            None if has_required_headers else "missing_column",
            len(records) - num_rejected,
            num_rejected,
        )
    try:
        elements = json.loads(content)
    except ValueError:
        elements = None
    return (
        (None, len(elements), 0)
        if isinstance(elements, list)
        else ("not_an_array", 0, 0)
    )


def test_reports_first_matching_file_error(spark):
    cases = [
        ("withdrawals", 'other\n"a', "unclosed_quote"),
        ("withdrawals", 'proposal_id\r"a""', "unclosed_quote"),
        ("withdrawals", '\N{BOM}"proposal_id', "unclosed_quote"),
        ("withdrawals", '\N{BOM}"proposal_id"\n5" wide,"a"b"\n"\n"', None),
        ("withdrawals", "Proposal_id\n1", "missing_column"),
        ("withdrawals", "", "missing_column"),
        ("challenge_map", " [] ", None),
        *(
            ("challenge_map", text, "not_an_array")
            for text in ("", "null", "{}", "[1", "[1] [2]", "[1],[2]")
        ),
        ("minutes", "proposal_id", "unknown_kind"),
    ]
    files_df = table(
        spark, "upload_files", "kind content", [case[:2] for case in cases]
    )
    assert_rows(with_file_errors(files_df).select("kind", "content", "fault"), cases)


def test_sample_load_matches_reference_implementation(spark, medium, tmp_path):
    deliveries = defaultdict(dict)
    expected = []
    expected_errors = []
    for file in read_table_rows(medium, "upload_files"):
        deliveries[file["delivery_id"]][file["file_id"]] = inspect_file_reference(
            file["kind"], file["content"]
        )
    for delivery_id, files in deliveries.items():
        errors = sorted(
            (file_id, error) for file_id, (error, *_) in files.items() if error
        )
        counts = [
            0 if errors else sum(file_result[i] for file_result in files.values())
            for i in (1, 2)
        ]
        expected.append(
            (
                delivery_id,
                len(files),
                len(errors),
                not errors,
                *min(errors, default=(None, None)),
                *counts,
            )
        )
        expected_errors += errors
    with settings(spark, LARGE_TABLE_CONF):
        assert_rows(load_whole_deliveries(spark, medium, tmp_path), expected)
    assert_rows(
        get_latest_version(spark, tmp_path)
        .read(BROKEN_FILES)
        .select("file_id", "fault"),
        expected_errors,
    )


def test_rerun_skips_loaded_delivery_and_loads_corrected_delivery(spark, tmp_path):
    first_summary = (1, 3, 0, True, None, None, 5, 1)
    folder = OutputFolder(spark, tmp_path)
    summary_df = load_whole_deliveries(
        spark, make_upload_tables(spark, [*VALID_FILES, TRUNCATED_FILE]), tmp_path
    )
    assert_rows(
        summary_df, [first_summary, (2, 2, 1, False, 5, "unclosed_quote", 0, 0)]
    )
    assert_rows(folder.read_appended("withdrawals"), [])

    rerun_files = [
        *VALID_FILES,
        (5, 2, "entities", "proposal_id,kind\n1,remark"),
        (6, 1, "withdrawals", "proposal_id\n9"),
    ]
    summary_df = load_whole_deliveries(
        spark, make_upload_tables(spark, rerun_files), tmp_path, strict=True
    )
    assert_rows(summary_df, [first_summary, (2, 2, 0, True, None, None, 3, 0)])
    expected_tables = {
        "proposals": [
            (1, 1, 1, 1, "A\rB", None, [("Rating Given", "four"), ("by", "Ann")]),
            (1, 1, 3, 3, None, 3.5, []),
        ],
        "challenge_map": [
            (1, 2, 0, 5, "Five"),
            (1, 2, 1, None, None),
            (1, 2, 2, None, None),
        ],
        "withdrawals": [(2, 4, 1, 8, None, []), (2, 4, 2, 8, None, [])],
        "entities": [(2, 5, 1, 1, None, "remark", [])],
        QUARANTINE: [(1, 1, 2, "surplus_fields", "2,,2,A,surplus")],
        LATE_FILES: [(1, 6)],
    }
    for name, rows in expected_tables.items():
        assert_rows(folder.read_appended(name), rows)


def test_strict_mode_reports_malformed_file_and_writes_nothing(spark, tmp_path):
    with pytest.raises(StrictModeError, match="'file_id': 5.*unclosed_quote"):
        load_whole_deliveries(
            spark,
            make_upload_tables(spark, [*VALID_FILES, TRUNCATED_FILE]),
            tmp_path,
            batches=2,
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_failure_between_table_writes_commits_nothing(spark, tmp_path, monkeypatch):
    original_write = Version.write
    folder = OutputFolder(spark, tmp_path)

    def failing_write(version, name, df):
        if name == "withdrawals":
            raise RuntimeError("stopped")
        return original_write(version, name, df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Version, "write", failing_write)
        load_whole_deliveries(spark, make_upload_tables(spark, VALID_FILES), tmp_path)
    assert list(tmp_path.glob("v*/proposals")) and folder.latest() is None

    assert (
        load_whole_deliveries(
            spark, make_upload_tables(spark, VALID_FILES), tmp_path, batches=2
        ).count()
        == 2
    )
    assert sum(folder.read_appended(kind).count() for kind in FILE_KINDS) == 7


def test_does_not_reread_output_tables_or_rescan_uploads_for_lookups(
    spark, tmp_path, written_plans
):
    files = [
        (1, 1, "withdrawals", "proposal_id" + "\n8" * 3000),
        (2, 1, "challenge_map", json.dumps([7] * 2000)),
    ]
    make_upload_tables(spark, files)["upload_files"].write.parquet(
        str(tmp_path / "upload_files")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}), logged_work(
        spark, tmp_path
    ) as metrics:
        summary_df = load_whole_deliveries(spark, tmp_path, tmp_path / "output")
    assert_rows(summary_df, [(1, 2, 0, True, None, None, 5000, 0)])
    assert metrics.read < 100
    lookup_plans = [
        plan
        for plan in written_plans
        if "from_json" in plan and "regexp_extract_all" not in plan
    ]
    assert len(lookup_plans) == len(LOOKUP_TABLES) and "upload_files" not in "".join(
        lookup_plans
    )


def test_handles_nulls_duplicate_files_and_duplicate_headers(spark, tmp_path):
    csv_file = (
        1,
        1,
        "withdrawals",
        "note,proposal_id,proposal_id,note\na,8,9,NA\n,x,,b\n1,2,3,4,5",
    )
    invalid_files = [
        (2, 2, None, "[]"),
        (3, 2, "challenge_map", None),
        (4, 2, "proposals", None),
    ]
    files = [
        csv_file,
        csv_file,
        *invalid_files,
        *invalid_files,
        (5, 2, "challenge_map", "[1]"),
        (6, None, "challenge_map", "[1]"),
    ]
    with settings(spark, LARGE_TABLE_CONF):
        summary_df = load_whole_deliveries(
            spark, make_upload_tables(spark, files), tmp_path
        )
    accepted = [(1, 2, 0, True, None, None, 4, 2), (None, 1, 0, True, None, None, 0, 0)]
    assert_rows(summary_df, [*accepted, (2, 7, 6, False, 2, "unknown_kind", 0, 0)])
    errors = ("unknown_kind", "not_an_array", "missing_column")
    extra_fields = [
        [("note", "a"), ("proposal_id", "9")],
        [("proposal_id", "x"), ("note", "b")],
    ]
    expected_tables = {
        "withdrawals": [
            (1, 1, 1, 8, None, extra_fields[0]),
            (1, 1, 2, None, None, extra_fields[1]),
        ]
        * 2,
        "challenge_map": [(None, 6, 0, None, None)],
        BROKEN_FILES: [
            (2, file_id, kind, error)
            for (file_id, _, kind, _), error in zip(invalid_files, errors)
        ]
        * 2,
    }
    for name, rows in expected_tables.items():
        assert_rows(get_latest_version(spark, tmp_path).read(name), rows)


def test_empty_input_returns_empty_result(spark):
    assert_rows(load_whole_deliveries(spark, make_upload_tables(spark, [])), [])
