"""URL filtering by explicit allow and block rules, with host reputation as the fallback.

Most hosts have too few labelled pages for a reliable estimate. A host's share of good pages is
therefore shrunk towards that of its registered domain, the domain's towards that of its suffix,
and the suffix's towards that of the whole crawl. Each step is a beta-binomial update, with a prior
strength estimated from how similar the siblings at that level are. A host counts as only one sample
of its domain, however many pages it has, so it cannot dominate its siblings. Everything runs in the JVM.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from fundtally.llm.expressions import ascii_lower
from fundtally.operators.joins import lookup_join
from fundtally.session import materialize

ALLOW, BLOCK = "allow", "block"
ANCESTOR_LEVELS = ("domain", "suffix", "crawl")
# Common two-label public suffixes. For any other host, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
# Bounds on the prior strength, in pages, and the default for a level with no siblings to estimate it from.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 1000.0
DEFAULT_PRIOR = 10.0


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation for each row of ``pages``.

    ``outcomes`` has a ``url`` and a ``good`` flag for each labelled page. The longest matching rule
    applies, and block rules win ties. If no rule matches, a page is blocked when the ``upper_bound``
    of its host's ``good_share``, at the given ``confidence``, is below ``min_good_share``.

    A null URL or one without ``://`` has an empty host and path. A host without labels inherits its
    domain's reputation, and with no labels at all only rules can block. Null outcomes are ignored.
    Duplicate rows and null ids are processed like any other row, and extra columns are ignored.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("good"))
    reputation = compute_host_reputation(
        outcomes.select("url", "good").unionByName(unlabelled), confidence, suffixes
    )
    scored_urls = lookup_join(
        urls, reputation.select("host", "good_share", "upper_bound"), "host"
    )
    reputation_verdict = when(col("upper_bound") < min_good_share, BLOCK).otherwise(
        ALLOW
    )
    return scored_urls.withColumn("fit", _match_longest_rule(rules)).select(
        *urls.columns,
        "fit.rule",
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "good_share",
        "upper_bound",
    )


def extract_host(url_col: str) -> Column:
    """Extract the text from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return ascii_lower(coalesce(regexp_extract(url_col, "://([^/?#]*)", 1), lit("")))


def extract_path(url_col: str) -> Column:
    """Extract the text after the host, up to a ``?`` or ``#``."""
    return coalesce(regexp_extract(url_col, "://[^/?#]*([^?#]*)", 1), lit(""))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return each ``host`` in ``outcomes`` with its ``domain``, ``labelled`` and ``good`` counts, and posterior.

    ``good_share`` is the posterior mean, and ``upper_bound`` its ``confidence`` quantile under the
    normal approximation. The bound is slightly too low, and so too strict, for a bad host with few pages.

    Only the two-label suffixes in ``suffixes`` are recognised. Hosts under any other (``com.sg`` by default)
    are grouped into one registered domain, so pass those from the Public Suffix List for a web-wide crawl.
    """
    counts = outcomes.groupBy(extract_host("url").alias("host")).agg(
        F.count("good").alias("labelled"), count_if("good").alias("good")
    )
    hosts = materialize(counts.withColumns(_get_host_ancestors(suffixes)))
    levels, pooled = [], hosts
    for depth, parent_col in enumerate(ANCESTOR_LEVELS):
        strength = estimate_prior_strength(pooled, parent_col)
        levels.append((pooled, parent_col, strength))
        pooled = materialize(
            _pool_sibling_counts(pooled, strength, ANCESTOR_LEVELS[depth:])
        )
    posterior = pooled.withColumn(
        "good_share", (col("good") + 1) / (col("labelled") + 2)
    )
    for level, parent_col, strength in reversed(levels):
        priors = posterior.select(parent_col, col("good_share").alias("prior"))
        weight = col("labelled") + strength
        mean = (col("good") + strength * col("prior")) / weight
        stddev = sqrt(mean * (1 - mean) / (weight + 1))
        bound = least(mean + NormalDist().inv_cdf(confidence) * stddev, lit(1.0))
        posterior = lookup_join(level, priors, parent_col, "inner").withColumns(
            {"good_share": mean, "upper_bound": bound}
        )
    return posterior.select(
        "host", "domain", "labelled", "good", "good_share", "upper_bound"
    )


def _get_host_ancestors(suffixes: Sequence[str]) -> dict[str, Column]:
    """Build the registered domain, suffix and crawl columns. An IP address is its own domain, with an empty suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip_address = hostname.rlike(r"\A([0-9.]+|\[.*\])\z")

    def get_last_labels(count: int) -> Column:
        has_two_label_suffix = substring_index(hostname, ".", -2).isin(list(suffixes))
        return when(
            has_two_label_suffix, substring_index(hostname, ".", -count - 1)
        ).otherwise(substring_index(hostname, ".", -count))

    return {
        "domain": when(is_ip_address, hostname).otherwise(get_last_labels(2)),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(1)),
        "crawl": lit(0),
    }


def _pool_sibling_counts(
    counts: DataFrame, strength: float, keys: Sequence[str]
) -> DataFrame:
    """Aggregate sibling counts to their parent as effective sample sizes, given the prior ``strength``.

    A sibling's n pages have correlation 1 / (strength + 1), so its effective size is n (strength + 1) / (n + strength).
    """
    page_weight = (strength + 1) / (col("labelled") + strength)
    # Sum as decimals so that the total does not depend on summation order.
    totals = (
        F.sum((col(c) * page_weight).cast("decimal(28, 14)")).cast("double").alias(c)
        for c in ("labelled", "good")
    )
    return counts.groupBy(*keys).agg(*totals)


def estimate_prior_strength(counts: DataFrame, parent_col: str) -> float:
    """Estimate the strength, in pages, of the beta prior that siblings share, by the method of moments.

    Siblings are grouped by ``parent_col``. With intraclass correlation r, the expected chi-square of k siblings
    with n pages each and N in total is (k - 1) + r (N - sum(n^2) / N - (k - 1)). The strength is 1 / r - 1.
    Each group is capped at r = 1; otherwise one huge host could weaken the prior for the whole crawl.
    """
    labelled = col("labelled").cast("double")
    good = col("good").cast("double")
    group_stats = (
        counts.filter(labelled > 0)
        .groupBy(parent_col)
        .agg(
            (F.count("*") - 1).alias("freedom"),
            (F.sum(labelled) - F.sum(labelled * labelled) / F.sum(labelled)).alias(
                "spread"
            ),
            (F.sum(good) / F.sum(labelled)).alias("share"),
            (
                F.sum(good * good / labelled)
                - F.sum(good) * F.sum(good) / F.sum(labelled)
            ).alias("squares"),
        )
    )
    chi_square = try_divide("squares", col("share") * (1 - col("share")))
    mixed_groups = group_stats.filter(chi_square.isNotNull() & (col("freedom") > 0))
    capped_chi_square = least(chi_square, col("spread"))
    excess, max_excess = mixed_groups.agg(
        F.sum(capped_chi_square - col("freedom")), F.sum(col("spread") - col("freedom"))
    ).first()
    if max_excess is None or max_excess < 1:
        return DEFAULT_PRIOR
    # Round so that the result does not depend on the order in which partitions were summed.
    return (
        round(min(max(max_excess / excess - 1, WEAKEST_PRIOR), STRONGEST_PRIOR), 3)
        if excess > 0
        else STRONGEST_PRIOR
    )
