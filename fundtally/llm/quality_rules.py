"""Document quality rules, evaluated as a cascade that short-circuits on the first failure.

Independent filters are cheapest to run in descending order of rejection rate per unit cost. Both
are profiled on a sample of the input corpus. The order affects the runtime and which rule is
reported for a rejection, but never whether a document is kept.
"""

import copy
import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from fundtally.llm.documents import select_texts
from fundtally.llm.words import WHITESPACE
from fundtally.llm.workers import map_texts

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SAMPLE_SIZE = 2000


class TextMetrics:
    """Lazily computed metrics for one text. Words are delimited by ASCII whitespace."""

    def __init__(self, text: str):
        self._length = len(text)
        self._utf8 = text.encode()

    def count(self, characters: str) -> int:
        """Count occurrences of any of the given ASCII ``characters``."""
        return len(self._utf8) - len(self._utf8.translate(None, characters.encode()))

    @cached_property
    def words(self) -> list[bytes]:
        """The words, as UTF-8 bytes."""
        return self._utf8.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines, as UTF-8 bytes."""
        return [line for line in self._utf8.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of non-whitespace code points."""
        return self._length - self.count(WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        """The number of markup characters."""
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by a word 5-gram that occurs more than once."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        counts = Counter(ngrams)
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return REPEAT_WINDOW + sum(
            min(next_start - start, REPEAT_WINDOW)
            for start, next_start in zip(starts, starts[1:])
        )


# Maps each rule name to a predicate that returns True to reject the text.
Rules = Mapping[str, Callable[[TextMetrics], bool]]

DEFAULT_RULES: Rules = {
    "too_few_words": lambda text: text.n_words < MIN_WORDS,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words
    > MAX_REPEAT_PERCENT * text.n_words,
    "repeated_lines": lambda text: 2 * text.n_dup_lines > len(text.lines),
    "too_many_symbols": lambda text: 10 * text.n_symbols > text.n_words,
    "odd_word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 20 * text.n_words,
    "mostly_capitals": lambda text: 2 * text.count(string.ascii_uppercase)
    > text.word_chars,
    "mostly_digits": lambda text: 2 * text.count(string.digits) > text.word_chars,
    "too_many_exclamations": lambda text: 2 * text.count("!") > text.n_words,
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Rules = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return each ``doc_id`` with a ``kept`` flag and, if rejected, the failing rule in ``rejected_by``.

    ``report`` lists :class:`TextMetrics` attributes to output for every document, including rejected ones.
    Rules are ordered by profiling about ``sample_size`` documents. An empty or null text has no words, so
    the default rules reject it; see :mod:`fundtally.llm` for other edge cases.
    """
    texts = select_texts(docs)
    estimates = {
        row.rule: row
        for row in profile_rules(texts, rules, report, sample_size).collect()
    }
    rule_order = order_rules_by_efficiency(
        {name: (row.rejected_share, row.seconds) for name, row in estimates.items()}
    ) or list(rules)

    def evaluate_batch(batch: pa.RecordBatch) -> dict:
        columns = {name: [] for name in (*report, "rejected_by")}
        for metrics in map(TextMetrics, batch["text"].to_pylist()):
            for name in report:
                columns[name].append(getattr(metrics, name))
            columns["rejected_by"].append(
                next((name for name in rule_order if rules[name](metrics)), None)
            )
        return {"doc_id": batch["doc_id"], **columns}

    schema = ", ".join(
        ["doc_id long", *(f"{name} long" for name in report), "rejected_by string"]
    )
    return map_texts(texts, evaluate_batch, schema).withColumn(
        "kept", col("rejected_by").isNull()
    )


def profile_rules(
    texts: DataFrame, rules: Rules, precomputed_metrics: Sequence[str], sample_size: int
) -> DataFrame:
    """Measure the ``rejected_share`` and mean CPU ``seconds`` of each ``rule`` on a sample.

    ``precomputed_metrics`` are cached before timing starts, so they do not count towards a rule's cost.
    """

    def profile_batch(batch: pa.RecordBatch) -> dict:
        measurements = {"rule": [], "rejected": [], "seconds": []}
        for metrics in map(TextMetrics, batch["text"].to_pylist()):
            for name in precomputed_metrics:
                getattr(metrics, name)
            for name, predicate in rules.items():
                metrics_copy = copy.copy(metrics)
                start_time = time.thread_time()
                measurements["rejected"].append(float(predicate(metrics_copy)))
                measurements["seconds"].append(time.thread_time() - start_time)
                measurements["rule"].append(name)
        return measurements

    sample = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    measurements = map_texts(
        sample, profile_batch, "rule string, rejected double, seconds double"
    )
    return measurements.groupBy("rule").agg(
        avg("rejected").alias("rejected_share"), avg("seconds").alias("seconds")
    )


def order_rules_by_efficiency(
    estimates: Mapping[str, tuple[float, float]],
) -> list[str]:
    """Sort rules by descending rejections per unit cost, given ``(rejection rate, cost)``; break ties by lower cost."""

    def sort_key(name: str) -> tuple[float, float, str]:
        rejection_rate, cost = estimates[name]
        return cost / rejection_rate if rejection_rate else float("inf"), cost, name

    return sorted(estimates, key=sort_key)
