"""Loading byte-level BPE vocabularies and tokenizing batches of texts with them."""

import base64
import json
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession

from fundtally.errors import InputError
from fundtally.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges
from fundtally.llm.pre_tokens import find_pre_token_boundaries
from fundtally.llm.words import read_prefix_bytes, to_utf8_buffer
from fundtally.llm.workers import from_binary_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_BITS = 20
MAX_IDS_PER_CACHE_ENTRY = 11
CACHE_KEY_BYTES = 24
# Delimits the pre-tokens passed to the BPE encoder, whose split pattern skips this character.
SEPARATOR = 0x1F


def get_vocabulary_path(name: str) -> str:
    """Return the path of the vocabulary file ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise InputError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read the token-to-id mapping from a ``.tiktoken`` file, or a tokenizer JSON whose ids follow merge order."""
    path = Path(path)
    if path.suffix != ".json":
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}
    config = json.loads(path.read_bytes())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_byte_level or config["normalizer"] or model["type"] != "BPE":
        raise InputError(f"{path} is not a plain byte-level BPE tokenizer.")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise InputError(f"The ids in {path} do not follow its order of merges.")
    # These files map printable bytes to the same code points, and all other bytes to code points from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code_point_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), 0x100)
    )
    special_ids = {token["id"] for token in config["added_tokens"]}
    ordinary_tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank not in special_ids
    )
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in ordinary_tokens
    }


class Vocabulary:
    """Encodes and decodes batches of texts. Special token strings are treated as ordinary text.

    The token ids of short pre-tokens are stored in a fixed-size cache keyed by their exact bytes.
    Only cache misses are sent to tiktoken for BPE merging.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._merger = self._merger_of(rf"[^\x{SEPARATOR:02x}]+")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._token_bytes = np.diff(from_binary_array(self._tokens, np.uint8)[1])
        self._memo_keys = np.zeros((1 << CACHE_BITS, CACHE_KEY_BYTES // 8), np.uint64)
        # Each row holds a pre-token's ids, with their count in the last column.
        self._memo_ids = np.zeros(
            (1 << CACHE_BITS, MAX_IDS_PER_CACHE_ENTRY + 1),
            np.min_scalar_type(max(id_to_token)),
        )

    def __reduce__(self) -> tuple:
        return Vocabulary, (self._ranks,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        id_buffer, id_starts, counts, offsets = self._look_up(texts)
        return id_buffer.take(concat_ranges(id_starts, counts)), offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self._look_up(texts)[-1])

    def decode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated raw bytes of the tokens and the byte offsets that delimit each text."""
        content, token_offsets = from_binary_array(self._tokens.take(ids), np.uint8)
        return content, token_offsets[offsets]

    def _look_up(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return a buffer of token ids, each pre-token's start and count in it, and the per-text token offsets."""
        content, text_offsets = to_utf8_buffer(texts)
        boundaries = find_pre_token_boundaries(content, text_offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        keys = read_prefix_bytes(content, starts, lengths, CACHE_KEY_BYTES)
        keys.view(np.uint8)[:, -1] = np.minimum(lengths, CACHE_KEY_BYTES)
        slots = (
            reduce(lambda acc, part: (acc + part) * GOLDEN_GAMMA, keys.T, 0)
            >> 64 - CACHE_BITS
        ).view(np.int64)
        cached = self._memo_ids.take(slots, axis=0)
        misses = np.flatnonzero(
            reduce(np.logical_or, (self._memo_keys.take(slots, axis=0) != keys).T)
        )
        new_ids, new_offsets = self._merge(content, starts[misses], lengths[misses])
        self._remember(slots[misses], keys.take(misses, axis=0), new_ids, new_offsets)

        counts = cached[:, -1].astype(np.int64)
        id_starts = np.arange(0, cached.size, MAX_IDS_PER_CACHE_ENTRY + 1)
        counts[misses], id_starts[misses] = (
            np.diff(new_offsets),
            new_offsets[:-1] + cached.size,
        )
        offsets = lengths_to_offsets(counts)[boundaries.searchsorted(text_offsets)]
        return np.concatenate([cached.ravel(), new_ids]), id_starts, counts, offsets

    def _merge(
        self, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        delimited = content.take(concat_ranges(starts, lengths + 1))
        delimited[np.cumsum(lengths + 1) - 1] = SEPARATOR
        if np.count_nonzero(delimited == SEPARATOR) == len(starts):
            ids = self._merger.encode_to_numpy(
                delimited.tobytes().decode(), disallowed_special=()
            )
        else:
            pre_tokens = (
                content[start:end].tobytes().decode()
                for start, end in zip(starts, starts + lengths)
            )
            ids = np.concatenate(
                [
                    self._single_merger.encode_ordinary(pre_token)
                    for pre_token in pre_tokens
                ]
            )
        return ids.astype(self._memo_ids.dtype), lengths_to_offsets(
            self._token_bytes.take(ids)
        ).searchsorted(lengths_to_offsets(lengths))

    @cached_property
    def _single_merger(self) -> tiktoken.Encoding:
        """Fallback encoder that takes one pre-token at a time, for the rare batch whose text contains ``SEPARATOR``."""
        return self._merger_of("(?s).+")

    def _merger_of(self, pattern: str) -> tiktoken.Encoding:
        # With no special tokens defined, tiktoken would check for one after every character.
        dummy_special_tokens = {"<|unused|>": max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=self._ranks,
            special_tokens=dummy_special_tokens,
        )

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        counts = np.diff(offsets)
        cacheable = np.flatnonzero(
            (keys[:, -1] >> 56 < CACHE_KEY_BYTES)
            & (counts <= MAX_IDS_PER_CACHE_ENTRY)
            & (counts > 0)
        )
        slots, first_idx = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_idx]
        rows = ids.take(
            offsets[selected, None] + np.arange(MAX_IDS_PER_CACHE_ENTRY + 1),
            mode="clip",
        )
        rows[:, -1] = counts[selected]
        self._memo_keys[slots], self._memo_ids[slots] = (
            keys.take(selected, axis=0),
            rows,
        )


@dataclass(frozen=True)
class SharedVocabulary:
    """A handle to a broadcast vocabulary, so that executors do not need a copy of its file."""

    digest: str
    size: int
    ranks: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str | os.PathLike) -> "SharedVocabulary":
        """Read the vocabulary from the local file ``path`` and broadcast it."""
        ranks = read_ranks(path)
        digest = xxhash.xxh3_128_hexdigest(Path(path).read_bytes())
        return cls(digest, max(ranks.values()) + 1, spark.sparkContext.broadcast(ranks))


@lru_cache(maxsize=1)
def opened(shared: SharedVocabulary) -> Vocabulary:
    """Return this worker's ``Vocabulary`` for ``shared``, whose cache is reused across tasks."""
    return Vocabulary(shared.ranks.value)
