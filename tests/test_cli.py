"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from fundtally import cli
from fundtally.jobs import JOBS
from fundtally.sinks.outputs import RESULT
from tests.example_fund import write_files
from tests.support import assert_rows, read_exported_files, get_latest_version


@pytest.mark.parametrize(
    "command", [[], *([name.replace("_", "-")] for name in JOBS)], ids=str
)
def test_help_prints_usage_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: fundtally" in capsys.readouterr().out


def test_accepts_individual_table_paths(spark, fund, tmp_path, capsys):
    table_args = [
        f"--table={name}={fund / name}.csv" for name in ("proposals", "voting_results")
    ]
    assert (
        cli.main(
            [
                "fund-stats-funded",
                *table_args,
                f"--output={tmp_path}",
                "--setting-title=Beta",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out == read_exported_files(tmp_path)[0]
    assert read_exported_files(tmp_path)[0].endswith("(challenge setting): 2\n")


def test_publishes_result_of_query_only_job(spark, fund, tmp_path):
    assert (
        cli.main(
            [
                "top-fraction-curve",
                f"--source={fund}",
                f"--output={tmp_path}",
                "--percents",
                "25",
                "100",
            ]
        )
        == 0
    )
    curve_df = (
        get_latest_version(spark, tmp_path).read(RESULT).filter("challenge = 'Beta'")
    )
    assert_rows(
        curve_df.select("top_percent", "k", "cutoff_rating"),
        [(25, 1, 4.25), (100, 3, 2.0)],
    )


def test_runs_streaming_job(spark, small, tmp_path):
    assert (
        cli.main(
            [
                "stream-criteria-score",
                f"--source={small}",
                f"--output={tmp_path}",
                "--files-per-batch=1",
            ]
        )
        == 0
    )
    assert not get_latest_version(spark, tmp_path).read(RESULT).isEmpty()


def test_naive_timestamp_defaults_to_utc():
    args = cli.build_parser().parse_args(
        ["refresh-changed-challenges", "--output=x", "--cut-off=2024-03-01"]
    )
    assert args.cut_off == datetime(2024, 3, 1, tzinfo=UTC)


def test_errors_print_message_and_return_nonzero_exit_code(
    spark, fund, tmp_path, capsys, monkeypatch
):
    assert (
        cli.main(["assessor-profiles", f"--source={fund}", f"--output={tmp_path}"]) == 1
    )
    assert "lacks required columns: assessor_id" in capsys.readouterr().err

    write_files(
        tmp_path, {"withdrawals.txt": "proposal_id\nseven\n", "withdrawals.xlsx": ""}
    )
    for suffix, message in (
        ("txt", "no bigint: seven"),
        ("xlsx", "cannot be read from .xlsx files"),
    ):
        table_override = f"--table=withdrawals={tmp_path}/withdrawals.{suffix}"
        assert (
            cli.main(
                [
                    "vote-anomalies",
                    f"--source={fund}",
                    table_override,
                    f"--output={tmp_path}",
                ]
            )
            == 1
        )
        assert message in capsys.readouterr().err

    assert (
        cli.main(["fund-stats", f"--source={tmp_path}/nowhere", f"--output={tmp_path}"])
        == 1
    )
    assert "nowhere does not exist" in capsys.readouterr().err

    monkeypatch.delenv(cli.TOKEN_ENV_VAR, raising=False)
    assert (
        cli.main(
            [
                "fetch-campaigns",
                f"--output={tmp_path}",
                "--service-url=https://service.example",
            ]
        )
        == 1
    )
    assert cli.TOKEN_ENV_VAR in capsys.readouterr().err
