"""Tests for column expressions, using NumPy and Python's standard parsers as references."""

import csv
import io
import json

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from fundtally.functions.amounts import ask, ask_problem, sum_valid_amounts
from fundtally.functions.csv_text import (
    parse_value,
    quote,
    split_fields,
    split_records,
    unquote,
)
from fundtally.functions.json_text import is_json_object, json_elements
from fundtally.functions.ratings import review_score, round2, top_percent_count
from fundtally.functions.stages import get_stage_count
from fundtally.functions.words import words
from fundtally.schemas import STAGE_STATISTICS_TYPE
from tests.support import NAN, assert_rows, parse_csv, table

MAX_LONG = 2**63 - 1

special_text_strategy = st.text(alphabet='a ,"\\\n\r\N{SEEDLING}', max_size=6)


def evaluate(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, function, expected))) == expected


def as_grid(content):
    return transform(
        split_records(content), lambda record: transform(split_fields(record), unquote)
    )


def test_round2_matches_numpy(spark):
    values = np.arange(1000, 5001) / 1000
    assert (
        evaluate(spark, round2, values.tolist(), "double") == values.round(2).tolist()
    )


def test_top_percent_count_rounds_half_to_even(spark):
    counts_df = spark.range(20_000).select(
        "id", top_percent_count(col("id"), 10), top_percent_count(col("id"), 20)
    )
    assert_rows(counts_df, [(n, round(n * 0.1), round(n * 0.2)) for n in range(20_000)])


def test_review_score_skips_nulls_and_nan(spark):
    ratings = [(1.0, 2.0, 6.0), (NAN, None, 4.0), (NAN, None, None)]
    reviews_df = table(spark, "assessments", "impact feasibility auditability", ratings)
    assert_rows(reviews_df.select(review_score()), [(3.0,), (4.0,), (None,)])


def test_stage_count_uses_last_entry_even_if_count_is_null(spark):
    stats = [
        [("A", 5), None, ("A", 2), ("a", 9)],
        [("A", 5), ("A", None)],
        [(None, 1)],
        [],
        None,
    ]
    assert evaluate(
        spark,
        lambda entries: get_stage_count(entries, "A"),
        stats,
        STAGE_STATISTICS_TYPE,
    ) == [2, 0, 0, 0, 0]


def test_requested_amount_parses_numbers_and_integer_strings(spark):
    valid = {
        "12": 12,
        "12.9": 12,
        "-0.5": 0,
        "2.5e4": 25000,
        '" 12 "': 12,
        '"+12"': 12,
        '"-0012"': -12,
        '"0012"': 12,
    }
    valid |= {
        '"\\u0031"': 1,
        str(MAX_LONG): MAX_LONG,
        f'"{-MAX_LONG - 1}"': -MAX_LONG - 1,
        "1e-400": 0,
    }
    valid |= {"12.9999999999999999999": 12, "-12.9999999999999999999": -12}
    invalid = [
        '"12.5"',
        '"1,000"',
        '"1_000"',
        '"2e4"',
        '""',
        '"1 2"',
        "true",
        "[1]",
        '{"a":1}',
        "null",
        "012",
    ]
    invalid += [str(MAX_LONG + 1), f'"{MAX_LONG + 1}"', "1e19", "1e400", '"12', '12"']
    templates = [
        '{"requested_funds":%s}',
        '{"a":"b","requested_funds":%s,"c":"d"}',
        '{ "a": [], "requested_funds": %s }',
    ]
    for template in templates:
        assert_maps(
            spark,
            ask,
            {
                template % raw: amount
                for raw, amount in (valid | dict.fromkeys(invalid)).items()
            },
        )


def test_requested_amount_requires_exact_top_level_key_in_valid_json_object(spark):
    missing = [
        None,
        "",
        "[1]",
        '{"Requested_Funds":1}',
        '{"a":{"requested_funds":1}}',
        '{"requested_funds":null}',
    ]
    missing += [
        '{"requested_funds":1',
        '{"requested_funds":1}}',
        '{"requested_funds":1,}',
        '[{"requested_funds":1}]',
    ]
    assert_maps(
        spark,
        ask,
        dict.fromkeys(missing) | {'{"requested_funds":1,"requested_funds":2}': 2},
    )
    assert_maps(
        spark,
        ask_problem,
        dict.fromkeys(missing, "missing")
        | {'{"requested_funds":"null"}': "unreadable"},
    )


def test_sum_valid_amounts_returns_null_on_bigint_overflow(spark):
    amounts = [
        ("over", MAX_LONG),
        ("over", 1),
        ("back", MAX_LONG),
        ("back", 5),
        ("back", -6),
        ("none", None),
    ]
    totals_df = (
        spark.createDataFrame(amounts, "key string, ask bigint")
        .groupBy("key")
        .agg(sum_valid_amounts(col("ask")))
    )
    assert_rows(totals_df, [("over", None), ("back", MAX_LONG - 1), ("none", 0)])


def test_json_parsing_requires_single_well_formed_value(spark):
    # Synthetic documents that are intentionally invalid.
    invalid = [
        None,
        "",
        "null",
        "[1",
        "[1,]",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[NaN]",
        "['a']",
        '["a\nb"]',
        '[{"a":}]',
    ]
    invalid += [
        '{"a":1',
        '{"a":1}}',
        '{"a":1},{"b":2}',
        "{a:1}",
        '{"a":[1,]}',
        '"{}"',
        '"[]"',
    ]
    invalid += ['{"a":1},"end of document"', '[1],["end of document"]']
    assert_maps(
        spark,
        is_json_object,
        dict.fromkeys([*invalid, "[{}]"], False) | {' {"a":1,"a":[]}\n': True},
    )
    arrays = {" [ ]\n": [], '[{"a":1},null]': ['{"a":1}', None]}
    assert_maps(spark, json_elements, dict.fromkeys([*invalid, "{}"]) | arrays)


def test_json_elements_rejects_truncated_documents(spark):
    document = json.dumps(
        [{"id": 1, "tags": ["]", {"x": "}"}], "text": 'a "b" \\'}, [2], 3]
    )
    assert_maps(
        spark,
        json_elements,
        dict.fromkeys(document[:length] for length in range(len(document))),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    grids=st.lists(
        st.lists(st.lists(special_text_strategy, min_size=1, max_size=4), max_size=4),
        min_size=20,
        max_size=40,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_python_writer_output(spark, grids, quoting):
    def to_csv(grid) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(grid)
        return buffer.getvalue()

    assert evaluate(spark, as_grid, map(to_csv, grids)) == grids


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(special_text_strategy, min_size=50, max_size=100))
def test_quoted_fields_round_trip_through_python_reader(spark, texts):
    assert parse_csv(",".join(evaluate(spark, quote, texts))) == [texts]


def test_csv_corner_cases(spark):
    texts = [
        "",
        "\N{BOM}",
        "\n\r\n",
        '\N{BOM}"a",b\r\n\r\n1,\n',
        ',\n""\n \n',
        'a"b,c\\\nd',
        'a,"never closed\nb',
    ]
    assert evaluate(spark, as_grid, texts) == [parse_csv(text) for text in texts]


def test_large_fields_and_records_do_not_cause_stack_overflow(spark):
    text = '"' + 'x""' * 200_000 + '"\n' + "," * 50_000
    assert evaluate(spark, as_grid, [text]) == [[['x"' * 200_000], [""] * 50_001]]


def test_parse_value_handles_numeric_fields(spark):
    ids = {
        "7": 7,
        "-7": -7,
        "7.0": None,
        "7L": None,
        "4,5": None,
        str(MAX_LONG + 1): None,
    }
    assert_maps(spark, lambda text: parse_value(text, "bigint"), ids)
    ratings = {
        "4": 4.0,
        "4.5": 4.5,
        ".5": 0.5,
        "4,5": None,
        "four": None,
        "4d": None,
        "Infinity": None,
        "0x1p2": None,
    }
    assert_maps(
        spark, lambda text: parse_value(text, "double"), ratings | {"1e999": None}
    )


def test_words_lowercases_and_tokenizes_text(spark):
    assert_maps(
        spark,
        words,
        {"Café-2, WELL done!": ["café", "2", "well", "done"], "...": [], None: None},
    )
