import hashlib
import random

import numpy as np
import pytest

from fundtally.llm.byte_bpe import decode_documents, encode_documents
from fundtally.llm.queries import MULTILINGUAL_VOCABULARY, token_round_trips
from fundtally.llm.vocabulary import get_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, library_encoding
from tests.llm.test_vocabulary import FRAGMENTS
from tests.support import assert_rows


def encode_token_bytes(text: str) -> bytes:
    return np.array(library_encoding().encode_ordinary(text), "<u4").tobytes()


def assert_round_trip(docs_df, texts: dict[int, str], **encode_options) -> None:
    vocabulary_path = get_vocabulary_path(MULTILINGUAL_VOCABULARY)
    decoded_df = decode_documents(
        encode_documents(docs_df, vocabulary_path, **encode_options), vocabulary_path
    )
    assert_rows(
        decoded_df,
        [
            (doc_id, encode_token_bytes(text), text.encode())
            for doc_id, text in texts.items()
        ],
    )


def test_sample_encoding_matches_tiktoken(spark, medium, sample_texts):
    def compute_count_and_digests(text: str) -> tuple:
        return len(encode_token_bytes(text)) // 4, *(
            hashlib.sha256(data).hexdigest()
            for data in (encode_token_bytes(text), text.encode())
        )

    assert_rows(
        token_round_trips(spark, medium),
        [
            (doc_id, *compute_count_and_digests(text))
            for doc_id, text in sample_texts.items()
        ],
    )


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(4, 4), (7, 6), (32, 12)])
def test_round_trip_is_independent_of_chunk_boundaries(spark, chunk_chars, overlap):
    rng = random.Random(chunk_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 80))) for _ in range(400)]
    texts += [
        "a" * 300,
        " " * 300 + "a",
        "\n" * 99 + "b" * 99,
        "!" + "'ll" * 99,
        "ab " * 32,
    ]
    assert_round_trip(
        create_documents_df(spark, texts),
        dict(enumerate(texts)),
        chunk_chars=chunk_chars,
        overlap=overlap,
    )


def test_edge_case_rows(odd_docs):
    assert_round_trip(odd_docs, EDGE_CASE_TEXTS)


def test_empty_input(no_docs):
    assert_round_trip(no_docs, {})
