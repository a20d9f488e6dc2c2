"""Tests for versioned output folders, upserts and CSV exports."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col

from fundtally import files
from fundtally.errors import JobError
from fundtally.session import (
    CHECKPOINT_SETTING,
    materialize,
    release,
    get_shared_folder,
    replace_materialized,
)
from fundtally.sinks import text_files, upserts
from fundtally.sinks.outputs import RESULT, OutputFolder, publish_table
from fundtally.sinks.sheets import read_sheets, write_sheets
from fundtally.sinks.upserts import KeyedTable
from tests.support import LARGE_TABLE_CONF, assert_rows, parse_csv, settings

EDGE_CASE_TITLES = [
    "",
    " a",
    "A",
    "a",
    "a ",
    "NA",
    "a,b",
    'a "b"',
    "a\n\nb",
    "a\r\nb",
    "a.`b`\\",
    "\N{SEEDLING}",
    "（再）",
]


def upsert(spark, keyed_table: KeyedTable, rows) -> None:
    with keyed_table.folder.new_version() as version:
        keyed_table.upsert(version, spark.createDataFrame(rows, keyed_table.schema))


def test_uncommitted_version_is_ignored_and_no_version_is_deleted(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path / "odd [1] name")
    publish_table(spark.range(1), folder.path)
    with pytest.raises(RuntimeError), folder.new_version() as version:
        version.write(RESULT, spark.range(2))
        raise RuntimeError("stopped")
    assert_rows(folder.latest().read(RESULT), [(0,)])

    publish_table(spark.range(5, 6), folder.path)
    assert_rows(folder.latest().read(RESULT), [(5,)])
    assert_rows(folder.read_appended(RESULT), [(0,), (5,)])
    assert sorted(path.name for path in Path(folder.path).iterdir()) == [
        "v000000001",
        "v000000002",
        "v000000003",
    ]


def test_writer_avoids_relisting_versions_but_detects_external_writes(
    spark, tmp_path, monkeypatch
):
    keyed_table = KeyedTable(
        OutputFolder(spark, tmp_path), "scores", "key string, value int", ["key"]
    )
    upsert(spark, keyed_table, [("a", 1)])
    glob_spy = MagicMock(wraps=files.glob_descending)
    monkeypatch.setattr(files, "glob_descending", glob_spy)
    upsert(spark, keyed_table, [("b", 2)])
    assert_rows(keyed_table.read(), [("a", 1), ("b", 2)])
    assert not [
        call
        for call in glob_spy.call_args_list
        if call.args[1] == keyed_table.folder.path
    ]

    publish_table(spark.range(1), tmp_path)
    assert keyed_table.folder.latest().number == 3
    with keyed_table.folder.new_version():
        pass
    assert [version.number for version in keyed_table.folder.versions()] == [4, 3, 2, 1]


def test_materialized_tables_and_default_outputs_use_configured_shared_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_SETTING)
    for df in (materialize(spark.range(3)), publish_table(spark.range(3), None)):
        assert all(shared_folder in path for path in df.inputFiles())


def test_replaced_materialized_table_is_deleted_and_published_table_cannot_be_released(
    spark,
):
    original_df = materialize(spark.range(3))
    folder = Path(original_df.inputFiles()[0].removeprefix("file:")).parent
    assert folder.exists()
    assert_rows(replace_materialized(original_df, original_df.filter("id > 1")), [(2,)])
    assert not folder.exists()
    with pytest.raises(KeyError):
        release(publish_table(spark.range(3), None))


def test_cluster_requires_configured_shared_folder():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(JobError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_upserts_write_deltas_between_full_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "CHANGES_BETWEEN_COPIES", 2)
    keyed_table = KeyedTable(
        OutputFolder(spark, tmp_path), "scores", "key string, value int", ["key"]
    )
    expected = {}
    assert_rows(keyed_table.read(), [])
    for changes in (
        {"a": 1, None: 1},
        {"b": 2},
        {"a": None},
        {None: 4},
        {"b": 0, "c": 5},
    ):
        upsert(spark, keyed_table, list(changes.items()))
        expected |= changes
        assert_rows(keyed_table.read(), expected.items())
    assert [
        version.number
        for version in keyed_table.folder.versions()
        if version.has("scores")
    ] == [4, 1]


def test_upsert_does_not_overwrite_newer_row(spark, tmp_path):
    keyed_table = KeyedTable(
        OutputFolder(spark, tmp_path),
        "scores",
        "key int, age int, value string",
        ["key"],
        ["age"],
    )
    upsert(spark, keyed_table, [(1, 5, "kept"), (2, None, "replaced")])
    upsert(spark, keyed_table, [(1, 4, "late"), (2, 1, "new")])
    assert_rows(keyed_table.read(), [(1, 5, "kept"), (2, 1, "new")])


def test_add_accumulates_amounts_across_versions(spark, tmp_path):
    keyed_table = KeyedTable(
        OutputFolder(spark, tmp_path),
        "sums",
        "key string, amount bigint, twice bigint",
        ["key"],
    )
    for changes in ([("a", 1), (None, 2), ("b", 3)], [("a", -1), (None, 5), (None, 1)]):
        with keyed_table.folder.new_version() as version:
            keyed_table.add(
                version,
                spark.createDataFrame(changes, "key string, amount bigint"),
                twice=2 * col("amount"),
            )
    assert_rows(keyed_table.read(), [("a", 0, 0), (None, 8, 16), ("b", 3, 6)])


def read_csv_files(path: Path) -> dict[str, list[list[str]]]:
    return {
        str(file.relative_to(path)): parse_csv(file.read_bytes().decode())
        for file in path.rglob("[!._]*.*")
    }


def test_sheets_round_trip_edge_case_titles(spark, tmp_path):
    rows = [
        (fund, title, None if n == 2 else n / 4)
        for fund in (-1, 7)
        for n, title in enumerate(EDGE_CASE_TITLES)
    ]
    report = spark.createDataFrame(rows, "fund bigint, challenge string, figure double")
    path = tmp_path / "sheets"
    with settings(spark, LARGE_TABLE_CONF):
        write_sheets(
            report, str(path), {"figure": "Figure, net"}, per=report.select("fund")
        )

    sorted_titles = sorted(EDGE_CASE_TITLES)
    assert read_csv_files(path)["fund=7/report.csv"][0] == ["", *sorted_titles]
    assert_rows(
        read_sheets(spark, str(path), per=["fund"]),
        [
            (fund, 1, sorted_titles.index(title) + 1, "Figure, net", title, value)
            for fund, title, value in rows
        ],
    )


@pytest.mark.parametrize("width", [0, 1, 20_000])
def test_report_of_any_width_is_written_as_single_complete_file(spark, tmp_path, width):
    report = spark.range(width).selectExpr(
        "5 AS fund", "format_string('%05d', id) AS challenge", "id AS a", "-id AS b"
    )
    labels = {"a": "Up", "b": "Down"}
    ids = range(width)
    expected_sheet = [
        ["", *(f"{n:05}" for n in ids)],
        ["Up", *map(str, ids)],
        ["Down", *(str(-n) for n in ids)],
    ]

    write_sheets(report, str(tmp_path / "whole"), labels)
    assert read_csv_files(tmp_path / "whole") == {"report.csv": expected_sheet}
    write_sheets(
        report, str(tmp_path / "each"), labels, per=spark.range(4, 6).toDF("fund")
    )
    labels_only_sheet = [[""], ["Up"], ["Down"]]
    assert read_csv_files(tmp_path / "each") == {
        "fund=4/report.csv": labels_only_sheet,
        "fund=5/report.csv": expected_sheet,
    }


def make_skewed_fund_report(spark):
    """Return a report of 300 funds, with most challenges in the first fund, and its expected sheets."""
    columns = (
        "if(id < 300, id, 0) AS fund",
        "format_string('%04d', id) AS challenge",
        "id AS a",
    )
    ids_by_fund = {fund: [fund] for fund in range(300)} | {0: [0, *range(300, 2_000)]}
    sheets = {
        fund: [["", *(f"{n:04}" for n in ids)], ["Up", *map(str, ids)]]
        for fund, ids in ids_by_fund.items()
    }
    return spark.range(2_000).selectExpr(*columns), {
        f"fund={n}/report.csv": sheet for n, sheet in sheets.items()
    }


def test_files_for_many_funds_are_finalized_on_executors(spark, tmp_path, monkeypatch):
    resolve_spy = MagicMock(wraps=files._resolve)
    monkeypatch.setattr(files, "_resolve", resolve_spy)
    report, expected_sheets = make_skewed_fund_report(spark)
    write_sheets(
        report, str(tmp_path / "odd [é] 100%"), {"a": "Up"}, per=report.select("fund")
    )
    assert read_csv_files(tmp_path / "odd [é] 100%") == expected_sheets
    assert resolve_spy.call_count < 10


def test_writes_same_files_to_jvm_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./out", tmp_path.as_uri()
    )
    report, expected_sheets = make_skewed_fund_report(spark)
    subset_df = report.filter("fund < 3")
    write_sheets(
        subset_df,
        "viewfs://exports/out/sheets",
        {"a": "Up"},
        per=subset_df.select("fund"),
    )
    assert read_csv_files(tmp_path / "sheets") == dict(
        list(expected_sheets.items())[:3]
    )


def test_task_retry_overwrites_its_files_but_non_empty_folder_is_rejected(
    spark, tmp_path
):
    chunks = spark.range(2).selectExpr(
        "nullif('a/b c', repeat('a/b c', id)) AS name", "0 AS task", "'x' AS text"
    )
    for _ in range(2):
        text_files._write_from_tasks(chunks, tmp_path.as_uri(), ["name"], "list.txt")
    assert_rows(spark.read.text(str(tmp_path)), [("x", "a/b c"), ("x", None)])
    with pytest.raises(JobError, match="already"):
        text_files.write_text_files(chunks, str(tmp_path), ["name"], "list.txt")
