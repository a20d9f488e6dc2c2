import re

from fundtally.llm.queries import QUALITY_METRICS, quality_verdicts
from fundtally.llm.quality_rules import apply_quality_rules, order_rules_by_efficiency
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows, read_table_rows


def compute_text_stats(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    starts_by_ngram = {}
    for start in range(len(words) - 4):
        starts_by_ngram.setdefault(tuple(words[start : start + 5]), []).append(start)
    repeated_positions = {
        start + offset
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
        for offset in range(5)
    }
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        len(repeated_positions),
    )


def passes_every_rule(text: str) -> bool:
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words = (
        compute_text_stats(text)
    )
    n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
    if n_words < 10:
        return False
    uppercase_ratio, digit_ratio = (
        len(re.findall(pattern, text)) / n_chars for pattern in ("[A-Z]", "[0-9]")
    )
    max_ratio = max(
        n_duplicate_lines / n_lines,
        uppercase_ratio,
        digit_ratio,
        text.count("!") / n_words,
    )
    return (
        n_repeated_words / n_words <= 0.2
        and n_symbols / n_words <= 0.1
        and 2 <= n_chars / n_words <= 20
        and max_ratio <= 0.5
    )


def test_sample_metrics_and_verdicts_match_reference(spark, medium, sample_texts):
    results = index_by_key(quality_verdicts(spark, medium))
    for doc_id, text in sample_texts.items():
        row, stats = results[doc_id], compute_text_stats(text)
        assert tuple(row[name] for name in QUALITY_METRICS) == stats
        assert row.base_failed == (stats[0] < 10 or 100 * stats[4] > 20 * stats[0])
        assert not (row.base_failed and row.kept)
        assert row.kept == passes_every_rule(text)
    labels = read_table_rows(medium, "labels")
    assert sum(
        results[label["doc_id"]].kept == label["quality"] for label in labels
    ) > 0.95 * len(labels)


def test_splits_words_on_ascii_whitespace_only(spark):
    texts = ["a\xa0b\x1fc\vd\fe\r\n😀 <é>", "x\n \nx\n \nx\r\nx "]
    texts += ["a a a a a a", "a b c d e a b c d", "a b c d e f a b c d e"]
    metrics_df = apply_quality_rules(
        create_documents_df(spark, texts), report=QUALITY_METRICS
    ).drop("rejected_by", "kept")
    assert_rows(
        metrics_df,
        [(doc_id, *compute_text_stats(text)) for doc_id, text in enumerate(texts)],
    )


def test_orders_rules_by_rejection_rate_per_unit_cost():
    estimates = {
        "idle": (0, 1),
        "dear": (0.9, 100),
        "tied": (0.2, 2),
        "cheap": (0.1, 1),
        "idler": (0, 5),
    }
    assert order_rules_by_efficiency(estimates) == [
        "cheap",
        "tied",
        "dear",
        "idle",
        "idler",
    ]


def test_slow_rule_runs_only_on_rows_that_pass_quick_rule(spark):
    call_count = spark.sparkContext.accumulator(0)

    def slow_rule(text) -> bool:
        call_count.add(1)
        return sum(range(200_000)) > 0 and text.n_words < 8

    rules = {"slow": slow_rule, "quick": lambda text: text.n_words < 6}
    result_df = apply_quality_rules(
        create_documents_df(spark, [generate_text(n, n % 10) for n in range(100)]),
        rules,
        sample_size=50,
    )
    sampling_calls = call_count.value
    expected_rejected_by = ["quick"] * 6 + ["slow"] * 2 + [None] * 2
    assert_rows(
        result_df, [(n, expected_rejected_by[n % 10], n % 10 >= 8) for n in range(100)]
    )
    assert 0 < sampling_calls < 100 and call_count.value - sampling_calls == 40


def test_edge_case_rows(odd_docs):
    result_df = apply_quality_rules(odd_docs, report=QUALITY_METRICS).drop(
        "rejected_by"
    )
    assert_rows(
        result_df,
        [
            (doc_id, *compute_text_stats(text), len(text) > 50)
            for doc_id, text in EDGE_CASE_TEXTS.items()
        ],
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF2062' AS STRING) AS text"
    )
    assert_rows(
        apply_quality_rules(invalid_utf8_df, report=["word_chars"]).select(
            "word_chars"
        ),
        [(3,)],
    )


def test_empty_input(no_docs):
    assert_rows(apply_quality_rules(no_docs), [])
