"""Tests for locating and reading input tables."""

import random
from http.client import IncompleteRead
from unittest.mock import MagicMock
from urllib.error import HTTPError

import pandas as pd
import pytest

from fundtally.errors import InputError
from fundtally.functions.csv_text import MISSING_VALUES
from fundtally.sources import http_fetch
from fundtally.sources.tables import read_table
from tests.example_fund import make_idea, write_files
from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows,
    parse_csv,
    get_physical_plan,
    settings,
)

UNESCAPED_QUOTE_TEXT = '5" wide'


def read_proposals(spark, folder, text):
    return read_table(spark, write_files(folder, {"proposals.csv": text}), "proposals")


def test_csv_columns_resolve_by_name_and_extra_columns_stay_strings(spark, tmp_path):
    text = '\N{BOM}Rating Given,a.b,Challenge,proposal_id\r\n4.5,007," x\\,\n""y"" ",12.0\r\n\r\n3\r\n'
    proposals = read_proposals(spark, tmp_path, text)
    assert (
        proposals.schema.simpleString()
        == "struct<rating:double,a.b:string,challenge:string,proposal_id:bigint>"
    )
    assert_rows(proposals, [(4.5, "007", ' x\\,\n"y" ', 12), (3.0, None, None, None)])


def test_extra_column_is_renamed_on_collision_with_schema_column(spark, tmp_path):
    proposals = read_proposals(
        spark, tmp_path, "proposal_id,Challenge,rating,Rating Given\n1,A,good,3\n"
    )
    assert_rows(proposals.select("rating", "rating_extra"), [(3.0, "good")])


def test_all_missing_value_markers_are_read_as_null(spark, tmp_path):
    records = "".join(f'{value},"{value}",{value}\n' for value in MISSING_VALUES)
    proposals = read_proposals(
        spark, tmp_path, f"proposal_id,Challenge,Rating Given\n{records}1, NA,2\n"
    )
    assert_rows(
        proposals, [(None, None, None)] * len(MISSING_VALUES) + [(1, " NA", 2.0)]
    )


def test_cast_error_reports_column_and_value(spark, tmp_path):
    with pytest.raises(
        Exception, match="'Rating Given' holds a value that is no double: four"
    ):
        read_proposals(
            spark, tmp_path, "proposal_id,Challenge,Rating Given\n1,A,four\n"
        ).collect()


@pytest.mark.parametrize("record", ["1,A,4,5", "2,C,4,,9"])
def test_record_with_too_many_fields_is_reported(spark, tmp_path, record):
    with pytest.raises(Exception, match=f"more fields than the header: {record}"):
        read_proposals(
            spark, tmp_path, f"proposal_id,Challenge,Rating Given\n{record}\n"
        ).collect()


@pytest.mark.parametrize("note", ["one line", "two\r\nlines"])
def test_each_csv_in_folder_is_parsed_with_its_own_header(spark, tmp_path, note):
    csv_texts = [
        "proposal_id,note,author\n1,n1,a1\n",
        f'author,proposal_id,note\r\na2,2,"{note}"\r\n',
    ]
    csv_texts += ["\nproposal_id\n3", ""]
    write_files(
        tmp_path,
        {f"withdrawals/odd [{n}] 100%.csv": text for n, text in enumerate(csv_texts)},
    )
    assert_rows(
        read_table(spark, tmp_path, "withdrawals"),
        [(1, "n1", "a1"), (2, note, "a2"), (3, None, None)],
    )
    write_files(tmp_path, {"withdrawals/other.csv": "ticket,note\n9,x\n"})
    with pytest.raises(InputError, match="lacks required columns: proposal_id"):
        read_table(spark, tmp_path, "withdrawals")


def test_missing_inputs_and_columns_are_reported(spark, tmp_path, fund):
    with pytest.raises(
        InputError, match="lacks required columns: rating .CSV header 'Rating Given'"
    ):
        read_proposals(spark, tmp_path, "proposal_id,Challenge,RATING GIVEN\n")
    with pytest.raises(
        InputError, match="'assessments' lacks required columns: assessor_id"
    ):
        read_table(spark, fund, "assessments", "assessor_id")
    for source in (tmp_path, {}, {"ideas": tmp_path / "nowhere"}):
        with pytest.raises(InputError, match="'ideas' is missing"):
            read_table(spark, source, "ideas")


def test_large_csv_is_read_in_multiple_partitions(spark, tmp_path):
    write_files(
        tmp_path,
        {"withdrawals.csv": "proposal_id\n" + "".join(f"{n}\n" for n in range(5_000))},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        withdrawals = read_table(spark, tmp_path, "withdrawals")
        assert withdrawals.rdd.getNumPartitions() > 1
        assert_rows(withdrawals, [(n,) for n in range(5_000)])


def test_quoted_line_breaks_are_preserved_across_file_splits(spark, tmp_path):
    rng = random.Random(2)
    records = ['proposal_id,size,"the\nnote"']
    for n in range(1_500):
        note = "".join(
            rng.choices(
                ["a", ",", '""', "\n", "\r\n", "\r"], k=3_000 if n == 700 else 6
            )
        )
        records.append(f'{n},{rng.choice(["small", UNESCAPED_QUOTE_TEXT])},"{note}"')
    text = "\r\n".join(records)
    with settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.files.maxPartitionBytes": "4k"}
    ):
        withdrawals = read_table(
            spark, write_files(tmp_path, {"withdrawals.csv": text}), "withdrawals"
        )
    header, *expected = parse_csv(text)
    assert withdrawals.columns == header
    assert_rows(withdrawals, [(int(key), *fields) for key, *fields in expected])


# Synthetic CSV inputs that are deliberately malformed.
@pytest.mark.parametrize(
    ("text", "line", "excerpt"),
    [
        ('proposal_id,note\n1,"a\n2,b\n3,c\n', 2, '1,"a'),
        ('proposal_id,note\r\n1,"a\r\nb"\r\n\r\n2,"say ""no""', 5, '2,"say ""no""'),
        ('proposal_id,note\r1,a\r2,"', 3, '2,"'),
        ('"proposal_id,note\n1,a', 1, '"proposal_id,note'),
    ],
)
def test_unclosed_quote_is_reported_with_file_and_line(
    spark, tmp_path, text, line, excerpt
):
    write_files(
        tmp_path,
        {
            "withdrawals/sound.csv": 'proposal_id,note\n7,"x\ny"',
            "withdrawals/cut off.csv": text,
        },
    )
    with pytest.raises(
        InputError, match=f"begins on line {line} of [^;]*/cut off.csv: {excerpt}$"
    ):
        read_table(spark, tmp_path, "withdrawals")


def test_unclosed_quote_fails_without_aggregating_remaining_lines(
    spark, tmp_path, written_plans
):
    records = "".join(f"{n},{chr(34) * (n == 40)}note\n" for n in range(5_000))
    write_files(tmp_path, {"withdrawals.csv": f"proposal_id,note\n{records}"})
    small_splits = settings(
        spark, LARGE_TABLE_CONF | {"spark.sql.files.maxPartitionBytes": "4k"}
    )
    with small_splits, pytest.raises(InputError, match="line 42 of"):
        read_table(spark, tmp_path, "withdrawals")
    assert "listagg" not in "".join(written_plans)


@pytest.mark.parametrize("note", ["plain", "a\rb\r\r\nc\n\r"])
def test_bare_carriage_return_ends_record_only_outside_quotes(spark, tmp_path, note):
    text = f'\N{BOM}proposal_id,note\r1,a\r\r2,"{note}"\r3,c\r\n4,d\n5,e\r'
    withdrawals = read_table(
        spark, write_files(tmp_path, {"withdrawals.csv": text}), "withdrawals"
    )
    assert_rows(withdrawals, [(1, "a"), (2, note), (3, "c"), (4, "d"), (5, "e")])


def test_large_csv_with_bare_carriage_returns_is_read_in_multiple_partitions(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {"withdrawals.csv": "proposal_id\r" + "".join(f"{n}\r" for n in range(5_000))},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        withdrawals = read_table(spark, tmp_path, "withdrawals")
        assert withdrawals.selectExpr("spark_partition_id()").distinct().count() > 1
        assert_rows(withdrawals, [(n,) for n in range(5_000)])


def test_files_with_different_headers_use_single_scan_and_errors_report_file(
    spark, tmp_path
):
    write_files(
        tmp_path,
        {f"withdrawals/{n}.csv": f"own_{n},proposal_id\nx,{n}\n" for n in range(6)},
    )
    withdrawals = read_table(spark, tmp_path, "withdrawals")
    assert get_physical_plan(withdrawals).count(") Scan text") == 1
    assert_rows(
        withdrawals.select("proposal_id", "own_2"),
        [(n, "x" if n == 2 else None) for n in range(6)],
    )
    write_files(tmp_path, {"withdrawals/odd.csv": "proposal_id\nsix\n"})
    with pytest.raises(Exception, match=r"no bigint: six \(in .*/odd.csv\)"):
        read_table(spark, tmp_path, "withdrawals").collect()


@pytest.mark.parametrize("encoding", ["cp1252", "utf-16"])
def test_non_utf8_csv_is_reported(spark, tmp_path, encoding):
    write_files(
        tmp_path,
        {"withdrawals/sound.csv": "proposal_id,note\n1,é \N{REPLACEMENT CHARACTER}\n"},
    )
    assert_rows(
        read_table(spark, tmp_path, "withdrawals"), [(1, "é \N{REPLACEMENT CHARACTER}")]
    )
    (tmp_path / "withdrawals/old export.csv").write_text(
        "proposal_id,note\n2,Café\n3,Cafè\n", encoding
    )
    with pytest.raises(
        InputError, match="not saved as UTF-8: [^;]*/old export.csv: [^;]*$"
    ):
        read_table(spark, tmp_path, "withdrawals")


def test_non_utf8_lookup_file_is_reported(spark, tmp_path):
    (tmp_path / "challenge_map.json").write_text(
        '[{"id": 1, "title": "Café"}]', "cp1252"
    )
    with pytest.raises(Exception, match="challenge_map.json is not saved as UTF-8"):
        read_table(spark, tmp_path, "challenge_map").collect()


@pytest.mark.parametrize("quoted", ['"a,""b"""', '"a\n \t\n\r\nb"'])
def test_irregular_csv_parsing_matches_pandas(spark, tmp_path, quoted):
    rng, lines = random.Random(3), [" ", "proposal_id,size,note"]
    values = ["", " ", "NA", '"NA"', " a ", "é\\", UNESCAPED_QUOTE_TEXT, '"a"b', quoted]
    for n in range(400):
        lines.append(",".join([str(n), *rng.choices(values, k=rng.randint(0, 2))]))
        lines += rng.choices(["", "  ", "\t "], k=rng.randint(0, 1))
    write_files(
        tmp_path,
        {
            "withdrawals.csv": "".join(
                line + rng.choice(["\n", "\r\n"]) for line in lines
            )
        },
    )
    expected = pd.read_csv(tmp_path / "withdrawals.csv").itertuples(index=False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        withdrawals = read_table(spark, tmp_path, "withdrawals")
        assert_rows(
            withdrawals,
            [
                tuple(None if pd.isna(value) else value for value in row)
                for row in expected
            ],
        )


def test_lookup_table_preserves_entry_order(spark, tmp_path):
    folder = write_files(
        tmp_path / "odd [1]",
        {"challenge_map.json": [{"id": 9, "title": "é"}, {"x": 1}, {"id": 2}]},
    )
    entries = read_table(spark, folder, "challenge_map")
    assert_rows(entries, [(0, 9, "é", None), (1, None, None, None), (2, 2, None, None)])


@pytest.mark.parametrize(
    ("name", "path"),
    [
        ("challenge_map", "challenge_map.json"),
        ("campaigns", "campaigns/campaign_id=1/body.json"),
        ("ideas", "ideas/campaign_id=1/page=0/body.json"),
        ("campaign_groups", "campaign_groups/group_id=1/body.json"),
    ],
)
def test_truncated_json_file_is_reported(spark, tmp_path, name, path):
    with pytest.raises(Exception, match=f"{path} is not one well-formed JSON"):
        read_table(
            spark, write_files(tmp_path, {path: '[{"id": 1}, {"id'}), name
        ).collect()


def test_saved_pages_must_be_contiguous_through_last_page(spark, tmp_path):
    def write_page(page: int, size: int) -> None:
        write_files(
            tmp_path,
            {
                f"ideas/campaign_id=4/page={page}/body.json": [
                    make_idea("Archive", 1, [], "1")
                ]
                * size
            },
        )

    write_page(0, 50)
    write_page(2, 0)
    with pytest.raises(InputError, match="Page 1 of campaign 4 is missing"):
        read_table(spark, tmp_path, "ideas")
    write_page(1, 50)
    assert read_table(spark, tmp_path, "ideas").count() == 100


def test_http_fetch_distinguishes_http_responses_from_connection_errors(monkeypatch):
    mock_urlopen = MagicMock()
    monkeypatch.setattr(http_fetch, "urlopen", mock_urlopen)
    # The URL and token are dummy test values.
    fetch = http_fetch.HttpFetch("https://service.example/api/", "made-up-token")
    assert "made-up-token" not in repr(fetch)

    response = mock_urlopen.return_value.__enter__.return_value
    response.status, response.read.return_value = 200, '{"name":"é"}'.encode()
    assert fetch("/v1/campaign/7") == (200, '{"name":"é"}')
    (request,) = mock_urlopen.call_args.args
    assert request.full_url == "https://service.example/api/v1/campaign/7"
    assert request.get_header("Api_token") == "made-up-token"

    mock_urlopen.side_effect = HTTPError(request.full_url, 403, "Forbidden", {}, None)
    assert fetch("/v1/campaign/7") == (403, None)
    mock_urlopen.side_effect = IncompleteRead(b"")
    with pytest.raises(ConnectionError):
        fetch("/v1/campaign/7")
