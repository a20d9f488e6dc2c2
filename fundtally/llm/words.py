"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts."""

from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash

from fundtally.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_to_row_indices,
    find_true_runs,
    mix64,
)
from fundtally.llm.workers import from_binary_array

WHITESPACE = " \t\n\v\f\r"
OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
UNKNOWN_CLASS = 0xFF
# Maximum read width from any offset in a text. The buffer is padded with this many line feeds.
MAX_READ_BYTES = 32
BLOCK_BYTES = 16
MAX_BLOCKWISE_BYTES = 48


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts``, padded at the end, and the text offsets."""
    content, offsets = from_binary_array(texts, np.uint8)
    return (
        np.concatenate([content, np.full(MAX_READ_BYTES, ord("\n"), np.uint8)]),
        offsets,
    )


def classify_characters(content: np.ndarray) -> np.ndarray:
    """Return the Unicode class of each byte's character: ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    classes = ((content | 0x20) - ord("a") < 26).view(np.uint8)
    classes += (content - ord("0") < 10).view(np.uint8) * NUMBER
    classes += (~non_blanks(content)).view(np.uint8) * SPACE
    non_ascii_indices = np.flatnonzero(content >= 0x80)
    non_ascii_bytes = content.take(non_ascii_indices)
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    class_cache = _get_class_cache()
    for code_point in np.unique(
        code_points[class_cache.take(code_points) == UNKNOWN_CLASS]
    ).tolist():
        class_cache[code_point] = next(
            (
                kind
                for kind in CLASS_PATTERNS
                if _get_class_matcher(kind).encode_ordinary(chr(code_point))
            ),
            OTHER,
        )
    classes[non_ascii_indices] = class_cache.take(code_points).take(
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    )
    return classes


@cache
def _get_class_matcher(kind: int) -> tiktoken.Encoding:
    """Return an encoding that matches only one character class, so results follow tiktoken's Unicode version."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        "class",
        pat_str=CLASS_PATTERNS[kind],
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )


@cache
def _get_class_cache() -> np.ndarray:
    return np.full(0x110000, UNKNOWN_CLASS, np.uint8)


def non_blanks(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (content != ord(" ")) & (content - ord("\t") > ord("\r") - ord("\t"))


def letters(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a Unicode letter."""
    return classify_characters(content) == LETTER


def letters_and_digits(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a Unicode letter or number."""
    return classify_characters(content) - LETTER <= NUMBER - LETTER


def read_prefix_bytes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Read the first ``width`` bytes of each span as a row of 64-bit integers, zero-padding shorter spans."""
    windows = np.ndarray(len(content) - width + 1, f"V{width}", content, strides=(1,))
    prefixes = windows[starts].view("<u8").reshape(-1, width // 8)
    prefixes &= _get_prefix_masks(width).take(lengths, axis=0, mode="clip")
    return prefixes


@cache
def _get_prefix_masks(width: int) -> np.ndarray:
    return (np.tri(width + 1, width, -1, np.uint8) * 0xFF).view("<u8")


class WordSpans:
    """Byte spans of the words in a batch of texts, where a word is a maximal run of ``alphabet`` bytes.

    ``starts`` and ``ends`` are offsets into the concatenated ``content``. Text i starts at
    ``text_bounds[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: Callable[[np.ndarray], np.ndarray]):
        terminated_texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        self.content, self.text_bounds = to_utf8_buffer(terminated_texts)
        self.starts, self.ends = find_true_runs(alphabet(self.content))
        self.bounds = self.starts.searchsorted(self.text_bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """Row index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    @cached_property
    def character_starts(self) -> np.ndarray:
        """Byte offset at which each character starts."""
        return np.flatnonzero(self.content & 0xC0 != 0x80)

    def opening_ends(self, num_chars: int) -> np.ndarray:
        """Return the end offset of each word's first ``num_chars`` characters, capped at the end of the word."""
        ends = self.starts
        for _ in range(num_chars):
            lead_bytes = self.content.take(ends)
            ends = ends + (
                np.uint8(1)
                + (lead_bytes >= 0xC0)
                + (lead_bytes >= 0xE0)
                + (lead_bytes >= 0xF0)
            )
        return np.minimum(ends, self.ends)

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its prefix up to ``ends`` if given."""
        lengths = (self.ends if ends is None else ends) - self.starts
        hashes = self._absorb(
            lengths.view(np.uint64) * GOLDEN_GAMMA, self.starts, lengths
        )
        pending = np.flatnonzero(lengths > BLOCK_BYTES)
        for offset in range(BLOCK_BYTES, MAX_BLOCKWISE_BYTES, BLOCK_BYTES):
            hashes[pending] = self._absorb(
                hashes[pending],
                self.starts[pending] + offset,
                lengths[pending] - offset,
            )
            pending = pending[lengths[pending] > offset + BLOCK_BYTES]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[self.starts[index] :][: lengths[index]]
            )
        return hashes

    def _absorb(
        self, state: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        block = read_prefix_bytes(self.content, starts, lengths, BLOCK_BYTES)
        return mix64(mix64(state + block[:, 0]) + block[:, 1])
