"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm.identifiers import ALL_KINDS, PII_KINDS
from fundtally.llm.pii import detect_pii, redact_pii
from fundtally.llm.queries import personal_data
from tests.event_log import logged_work
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    index_by_key,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            map(
                int,
                "".join(str(int(d) << i % 2) for i, d in enumerate(reversed(digits))),
            )
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a1@.. -+_(é٣",
    "255",
    "256",
    "0007",
    "1.2",
    "b@c.d",
    "4111 1111-11111111",
    "+1 (555) 010",
]


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_identifier_spans_match_reference_regexes(text):
    candidate_kinds = [kind for kind in PII_KINDS if re.search(kind.hint, text)]
    assert [
        (kind.name, *span) for kind in candidate_kinds for span in kind.spans(text)
    ] == find_reference_spans(text)


def test_long_character_runs_avoid_quadratic_time():
    text = "a" * 500_000 + " @ +" + "1" * 500_000 + ".1.1.1"
    start_time = time.process_time()
    assert [span for kind in PII_KINDS for span in kind.spans(text)] == []
    assert time.process_time() - start_time < 20


def test_sample_identifiers_match_reference_regexes(spark, medium, sample_texts):
    results = index_by_key(personal_data(spark, medium))
    assert results.keys() == sample_texts.keys()
    for doc_id, row in results.items():
        spans = find_reference_spans(sample_texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)


def test_quasi_identifiers_are_generalised_or_removed_in_all_documents(spark):
    redactions = {
        f"İé {n}x Qorvath Kalozzi wrote ann@mail.example": f"İé {n}x  Kal* wrote [EMAIL]"
        for n in range(12)
    }
    redactions["😀 QORVATH, again"] = "😀 , again"
    redactions["from 10.0.0.1 or +1 10.200.30.40"] = "from [IP] or [PHONE]"
    redactions |= {
        f"Twice {n}x +1 555 010 9999": f"Twice {n}x [PHONE]" for n in range(2)
    }
    duplicate_cases = [("Copied 4111111111111111", "Copied [CARD]")] * 5
    clean_cases = [(f"İé kalo wrote {generate_text(n, 20)}",) * 2 for n in range(300)]
    texts, expected = zip(*redactions.items(), *duplicate_cases, *clean_cases)
    assert_rows(redact_pii(create_documents_df(spark, texts)), enumerate(expected))


def test_name_cooccurring_with_email_is_redacted_regardless_of_distance(spark):
    clean_texts = [generate_text(n, 40) for n in range(4)] * 50
    pii_texts = [f"Qorvath {text} ann@mail.example" for text in clean_texts[:4]]
    redacted_texts = [f" {text} [EMAIL]" for text in clean_texts[:4]]
    assert_rows(
        redact_pii(create_documents_df(spark, pii_texts + clean_texts)),
        enumerate(redacted_texts + clean_texts),
    )


def test_term_spans_match_brute_force_over_word_email_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(300):
        people = rng.sample(range(25), rng.choice([0, 0, 1, 2]))
        words = [
            f"w{person}x{n}"
            for person in people
            for n in range(4)
            if rng.random() < 0.7
        ]
        words += [
            f"w{rng.randrange(25)}x{rng.randrange(6)}" for _ in range(rng.randint(0, 2))
        ]
        texts += [
            " ".join([*words, *(f"p{person}@mail.example" for person in people)])
        ] * rng.choice([1, 1, 3])
    doc_ids_by_token = {
        token: {doc_id for doc_id, text in enumerate(texts) if token in text.split()}
        for token in " ".join(texts).split()
    }

    def is_disclosure_risk(word: str, email: str) -> bool:
        shared_doc_ids = doc_ids_by_token[word] & doc_ids_by_token[email]
        information_content = math.log(len(texts) / len(doc_ids_by_token[email]))
        has_min_support = len({texts[doc_id] for doc_id in shared_doc_ids}) >= 3
        return (
            has_min_support
            and information_content
            + math.log(len(shared_doc_ids) / len(doc_ids_by_token[word]))
            >= 0.95 * information_content
        )

    words = {token for token in doc_ids_by_token if "@" not in token}
    risky_words = {
        word
        for word in words
        if any(
            is_disclosure_risk(word, email) for email in doc_ids_by_token.keys() - words
        )
    }
    assert 20 < len(risky_words) < len(words) - 60
    results = index_by_key(detect_pii(create_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = [
            match.span()
            for match in re.finditer(r"\S+", text)
            if match[0] in risky_words
        ]
        assert [(span.start, span.end) for span in results[doc_id].terms] == expected


def test_long_email_lists_avoid_word_email_cross_join(spark, tmp_path):
    contact_list = " ".join(f"name{n} p{n}@mail.example" for n in range(5_000))
    texts = [
        *(f"{contact_list} {n}" for n in range(3)),
        *(generate_text(n, 5) for n in range(50)),
    ]
    with logged_work(spark, tmp_path) as metrics:
        results = index_by_key(detect_pii(create_documents_df(spark, texts)))
    assert [
        (len(results[doc_id].identifiers), len(results[doc_id].terms))
        for doc_id in range(4)
    ] == [(5_000, 5_000)] * 3 + [(0, 0)]
    assert max(map(sum, metrics.made.values())) < 50_000


def test_detects_secret_values_and_ignores_ordinary_words():
    # These are fake credentials.
    secrets = {
        'token = "': "a1B2c3D4e5F6g7H8i9",
        "API_KEY: ": "0123456789abcdef.x_y-z",
        "use ": "ghp_" + "madeUp0" * 5,
    }
    for prefix, secret in secrets.items():
        assert list(ALL_KINDS[-1].spans(f'{prefix}{secret}." End')) == [
            (len(prefix), len(prefix + secret))
        ]
    assert not list(
        ALL_KINDS[-1].spans(
            "The key: internationalisation. A token = 5, the secret is 0123456789abcdef"
        )
    )


def test_preserves_schema_and_values_of_edge_case_rows(odd_docs):
    redacted_df = redact_pii(odd_docs)
    assert redacted_df.dtypes == odd_docs.dtypes
    assert_rows(
        redacted_df,
        [
            (None, *row, *["own"] * len(CONFLICTING_COLUMN_NAMES))
            for row in {**EDGE_CASE_TEXTS, 1: None}.items()
        ],
    )


def test_empty_input(no_docs):
    assert_rows(redact_pii(no_docs), [])
