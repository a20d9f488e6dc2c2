"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundtally import files
from fundtally.errors import InputError
from fundtally.jobs import JOBS, JOBS_BY_TOPIC
from fundtally.schemas import TABLES
from fundtally.sinks.outputs import FINISHED_MARKER, QUARANTINE, OutputFolder
from fundtally.streaming.batches import Pace
from fundtally.streaming.campaigns import stream_participant_counts
from fundtally.streaming.reviews import stream_daily_reviews
from fundtally.streaming.withdrawals import stream_withdrawal_corrections
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows,
    day,
    query_tables,
    settings,
    table,
)

STREAM_SOURCE_TABLES = {
    "stream_criteria_score": ["assessments"],
    "stream_daily_reviews": ["assessments"],
    "stream_withdrawal_corrections": ["assessments", "withdrawals"],
    "stream_latest_reviews": ["assessments"],
    "stream_assign_challenges": ["entities"],
    "stream_campaign_health": ["api_responses"],
    "stream_funded_by_challenge": ["voting_results"],
    "stream_participant_counts": ["ideas"],
}

QUARANTINE_SQL = {
    "stream_latest_reviews": "FROM assessments WHERE proposal_id IS NULL OR assessor_id IS NULL",
    "stream_campaign_health": """
        FROM api_responses WHERE endpoint = 'campaign' AND status = 200
        AND (campaign_id IS NULL OR json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT')""",
}

NUM_FILES = 4
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def write_table_parts(
    source_dir: Path, input_dir: Path, name: str, part_numbers: range
) -> None:
    """Split a table into :data:`NUM_FILES` random parts and write the selected ones to its input directory."""
    rows = pq.read_table(source_dir / f"{name}.parquet")
    indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
    (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
    for part in part_numbers:
        pq.write_table(
            rows.take(indices[part::NUM_FILES]),
            input_dir / f"{name}.parquet" / f"{part}.parquet",
        )


def append(spark, input_dir: Path, name: str, columns: str, rows) -> None:
    table(spark, name, columns, rows).coalesce(1).write.mode("append").parquet(
        str(input_dir / name)
    )


def inject_commit_failure(monkeypatch, after_commit: bool) -> None:
    """Fail a batch just before its commit marker is written, or just after if ``after_commit`` is true."""
    original_touch = files.touch

    def failing_touch(spark, location: str) -> None:
        if after_commit or not location.endswith(FINISHED_MARKER):
            original_touch(spark, location)
        if location.endswith(FINISHED_MARKER):
            raise RuntimeError("stopped")

    monkeypatch.setattr(files, "touch", failing_touch)


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS_BY_TOPIC["Streams"]])
def test_result_is_independent_of_row_order_and_restarts(
    spark, dirty, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    input_dir = tmp_path
    output_dir = tmp_path / "output"
    for static_table in set(TABLES) - set(STREAM_SOURCE_TABLES[name]):
        (input_dir / f"{static_table}.parquet").symlink_to(
            dirty / f"{static_table}.parquet"
        )
    for stream_table in STREAM_SOURCE_TABLES[name]:
        write_table_parts(dirty, input_dir, stream_table, range(2))
    assert_matches_sql(job(spark, input_dir, output_dir), job, input_dir)

    for stream_table in STREAM_SOURCE_TABLES[name]:
        write_table_parts(dirty, input_dir, stream_table, range(2, NUM_FILES))
    for after_commit in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            inject_commit_failure(patch, after_commit)
            job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)
    result = job(spark, input_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_matches_sql(result, job, dirty)

    folder = OutputFolder(spark, output_dir)
    assert len(list(folder.versions())) == 3
    if name in QUARANTINE_SQL:
        assert (
            folder.read_appended(QUARANTINE).count()
            == len(query_tables(dirty, QUARANTINE_SQL[name])[1])
            > 0
        )
    if "outcome" in result.columns:
        assert_rows(
            folder.read_appended("misses"), result.filter("outcome != 'matched'")
        )


@pytest.mark.parametrize("name", ["stream_latest_reviews", "stream_assign_challenges"])
def test_empty_input_directory_returns_empty_result(spark, small, tmp_path, name):
    source = {table_name: small / f"{table_name}.parquet" for table_name in TABLES} | {
        STREAM_SOURCE_TABLES[name][0]: tmp_path
    }
    assert JOBS[name](spark, source).isEmpty()


def test_missing_column_raises_input_error(spark, tmp_path):
    table(spark, "ideas").drop("slot").write.parquet(str(tmp_path / "ideas"))
    with pytest.raises(InputError, match="slot"):
        stream_participant_counts(spark, tmp_path)


def test_late_page_can_reduce_coproposer_count(spark, tmp_path):
    columns = "campaign_id page slot stage_label author_id contributors"
    append(spark, tmp_path, "ideas", columns, [(1, 1, 0, "Assess QA", 10, [(11,)])])
    assert_rows(
        stream_participant_counts(spark, tmp_path, tmp_path / "output"),
        [(1, 1, 1, 1, 2)],
    )
    append(spark, tmp_path, "ideas", columns, [(1, 0, 49, "Assess QA", 11, None)])
    assert_rows(
        stream_participant_counts(spark, tmp_path, tmp_path / "output"),
        [(1, 2, 2, 0, 2)],
    )


def test_duplicate_withdrawal_retracts_reviews_only_once(spark, tmp_path):
    def append_and_run(reviews, withdrawals):
        append(spark, tmp_path, "assessments", "proposal_id challenge impact", reviews)
        append(spark, tmp_path, "withdrawals", "proposal_id", withdrawals)
        return stream_withdrawal_corrections(spark, tmp_path, tmp_path / "output")

    assert_rows(
        append_and_run([(1, "A", 1.0), (None, "A", 4.0)], []), [("A", 2, 0, 2.5)]
    )
    assert_rows(append_and_run([(1, "A", 2.0)], [(1,)]), [("A", 1, 2, 4.0)])
    assert_rows(append_and_run([(1, "A", 2.0)], [(1,), (None,)]), [("A", 0, 4, None)])


def test_daily_reviews_use_utc_and_drop_only_exact_duplicates(spark, tmp_path):
    columns = "challenge impact note submitted_at received_at"
    on_time = ("A", NAN, None, day(0.99), day(1.99))
    near_duplicates = [
        ("A", None, None, *on_time[3:]),
        ("A", NAN, "", *on_time[3:]),
        (*on_time[:4], day(1.99 + 1e-10)),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        for rows in ([on_time], [on_time, *near_duplicates]):
            append(spark, tmp_path, "assessments", columns, rows)
            counts = stream_daily_reviews(spark, tmp_path, tmp_path / "output")
    assert_rows(counts, [("A", day(0).date(), 4, 1)])
