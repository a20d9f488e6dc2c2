import itertools
import json
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.errors import InputError
from fundtally.llm.pre_tokens import PRE_TOKEN_PATTERN, find_pre_token_boundaries
from fundtally.llm.queries import MULTILINGUAL_VOCABULARY, PACKING_VOCABULARY
from fundtally.llm.vocabulary import Vocabulary, read_ranks, get_vocabulary_path
from fundtally.llm.words import (
    WordSpans,
    letters_and_digits,
    non_blanks,
    to_utf8_buffer,
)
from tests.llm.support import library_encoding, encode_for_packing, generate_text

FRAGMENTS = [
    *"  ''stmd1٣.!\n\t\x00\x1f\x85\xa0 é漢😀",
    "re",
    "ve",
    "ll",
    "'s",
    "x" * 23,
    "<|endoftext|>",
    "<|unused|>",
]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def multilingual():
    return Vocabulary(read_ranks(get_vocabulary_path(MULTILINGUAL_VOCABULARY)))


@pytest.fixture(scope="module")
def from_json():
    return Vocabulary(read_ranks(get_vocabulary_path(PACKING_VOCABULARY)))


def split(values, offsets):
    return [values[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_pre_tokens_match_reference_regex(texts):
    buffer, offsets = to_utf8_buffer(pa.array(texts))
    pre_tokens = [
        bytes(pre_token).decode()
        for pre_token in split(buffer, find_pre_token_boundaries(buffer, offsets))
    ]
    assert pre_tokens == [
        pre_token
        for text in texts
        for pre_token in regex.findall(PRE_TOKEN_PATTERN, text)
    ]


@settings(max_examples=300, deadline=None)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_token_ids_match_reference_tokenizers_and_round_trip(
    multilingual, from_json, texts
):
    encoded = multilingual.encode(pa.array(texts))
    assert split(*encoded) == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert [
        bytes(text_bytes).decode()
        for text_bytes in split(*multilingual.decode(*encoded))
    ] == texts
    assert split(*from_json.encode(pa.array(texts))) == [
        encode_for_packing(text) for text in texts
    ]


def test_encoding_matches_reference_tokenizers_across_unicode_planes(
    multilingual, from_json
):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 101),
    ]
    text = "".join(
        f"a{character} {character}1{character}'s "
        for character in map(chr, code_points)
    )
    assert multilingual.encode(pa.array([text]))[
        0
    ].tolist() == library_encoding().encode_ordinary(text)
    assert from_json.encode(pa.array([text]))[0].tolist() == encode_for_packing(text)


def test_cached_words_encode_to_same_ids(multilingual):
    text = generate_text(3, 20_000)
    first_ids, second_ids = (
        multilingual.encode(pa.array([text]))[0].tolist() for _ in range(2)
    )
    assert first_ids == second_ids == library_encoding().encode_ordinary(text)


@pytest.mark.parametrize("character", ["a", " "])
def test_very_long_pre_token_round_trips(multilingual, character):
    text = character * 1_200_000 + "end"
    assert (
        multilingual.decode(*multilingual.encode(pa.array([text])))[0]
        .tobytes()
        .decode()
        == text
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    path = tmp_path / "words.json"
    path.write_text(
        json.dumps(
            {"model": {"type": "WordPiece"}, "pre_tokenizer": None, "normalizer": None}
        )
    )
    with pytest.raises(InputError, match="not a plain byte-level BPE"):
        read_ranks(path)


@settings(deadline=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_word_hashes_are_consistent_and_collision_free(texts):
    for alphabet, pattern in (
        (non_blanks, r"[^\x20\x09-\x0D]+"),
        (letters_and_digits, r"[\p{L}\p{N}]+"),
    ):
        word_spans, expected = WordSpans(pa.array(texts * 2), alphabet), [
            regex.findall(pattern, text) for text in texts * 2
        ]
        assert list(map(len, split(word_spans.starts, word_spans.bounds))) == list(
            map(len, expected)
        )
        for hashes, prefix_length in (
            (word_spans.hashes(), None),
            (word_spans.hashes(word_spans.opening_ends(3)), 3),
        ):
            terms = [word[:prefix_length] for word in itertools.chain(*expected)]
            assert (
                len(set(zip(terms, hashes.tolist())))
                == len(set(terms))
                == len(set(hashes.tolist()))
            )
