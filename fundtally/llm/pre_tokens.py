"""Pre-tokenisation for byte-level BPE, which only merges within a pre-token.

The result matches splitting with ``PRE_TOKEN_PATTERN``. Each boundary depends on only a few
neighbouring characters, so the split is vectorised over a whole batch rather than run match by match.
"""

import numpy as np

from fundtally.llm.words import SPACE, classify_characters

PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Maximum lookahead past a pre-token, in characters. A misaligned split also resynchronises within this distance.
CONTEXT_LENGTH = 3


def find_pre_token_boundaries(
    content: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the starting byte offset of each pre-token, followed by the end offset of the last text."""
    char_classes = classify_characters(content)
    is_text_start = np.zeros(len(content), bool)
    is_text_start[text_bounds] = True
    # A run of one character class forms a pre-token, together with a single leading ASCII space.
    is_boundary = is_text_start.copy()
    is_boundary[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        content[:-1] != ord(" ")
    )
    # Split off the last character of a whitespace run when non-whitespace follows.
    is_last_space = (
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_text_start[1:]
    )
    is_boundary[:-1] |= is_last_space & (content[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (content[:-1] >= 0x80))
    is_boundary[
        np.where(
            content[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    apostrophes = np.flatnonzero(is_boundary & (content == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (content[matches + offset] == letter) & ~is_text_start[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_boundary[: text_bounds[-1] + 1])
