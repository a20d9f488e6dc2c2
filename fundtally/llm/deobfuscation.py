"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspicious span of text is expanded into a lattice
of candidate characters, and the Viterbi algorithm finds the most likely decoding under the channel
model and a character n-gram model trained on the corpus's unobfuscated text.
"""

import io
import itertools
import math
import sys
from collections.abc import Callable, Iterator
from functools import cache, cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundtally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)

NGRAM_ORDER = 5
SMOOTHING = 4.0
ALPHABET_SIZE = 64
REMEMBERED, LONGEST_REMEMBERED = 50_000, 64

# Letters that each character can replace. Punctuation counts as a substitution only before a letter.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
}
PUNCTUATION_SUBSTITUTIONS = {"!": "il", "|": "il", "+": "t", "*": "aeiou"}
SEPARATOR_CHARS = "._-~*/"
LETTER, LOOKALIKE, MARK, SPACER, BLANK = range(1, 6)

# Channel model costs, as negative log probabilities.
SUBSTITUTED = 1.5
INSERTED = 0.5
STRETCHED = 1.0
STRAY = 2.0
# A gap or doubled letter indicates obfuscation if the spelling without it is more frequent by this factor.
SUSPICIOUS_RATIO = 4


class CharacterBatch:
    """Lowercased texts, each followed by ``terminator``, concatenated as ``text`` and as code ``points``."""

    def __init__(self, texts: pa.Array, terminator: str):
        texts = pc.utf8_lower(texts).to_pylist()
        self.text = terminator.join([*texts, ""])
        self.points = np.frombuffer(self.text.encode("utf-32-le"), "<u4")
        self.text_bounds = lengths_to_offsets(
            [len(text) + len(terminator) for text in texts]
        )
        self.classes = _build_char_class_table().take(self.points)
        # Do not classify the end of a text as whitespace, so that no span crosses into the next text.
        self.classes[self.text_bounds[1:] - 1] = 0


class Counts:
    """Lookup table from 64-bit character n-gram ``keys`` to ``counts``. Missing keys have a count of 0.

    Keys are hashed uniformly and sorted, so their high bits locate an entry to within a position or two.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        hashes = keys.view(np.uint64) * GOLDEN_GAMMA
        bits = len(keys).bit_length() + 1
        order = hashes.argsort()
        # Append the maximum key as a sentinel so that every probe terminates.
        self._keys = np.append(hashes[order], np.uint64(2**64 - 1))
        self._counts = np.append(counts[order], 0).astype(np.float32)
        self._shift = 64 - bits
        self._firsts = lengths_to_offsets(
            np.bincount(self._slots(hashes), minlength=1 << bits)
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def __getitem__(self, key: int) -> float:
        key_hash = key * int(GOLDEN_GAMMA) & 2**64 - 1
        position = self._firsts.item(key_hash >> self._shift)
        while self._keys.item(position) < key_hash:
            position += 1
        return (
            self._counts.item(position)
            if self._keys.item(position) == key_hash
            else 0.0
        )

    def take(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each of ``keys``."""
        hashes = keys.ravel() * GOLDEN_GAMMA
        positions = self._firsts.take(self._slots(hashes)).astype(np.intp)
        pending = np.flatnonzero(self._keys.take(positions) < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys.take(positions[pending]) < hashes[pending]]
        return (
            self._counts.take(positions) * (self._keys.take(positions) == hashes)
        ).reshape(keys.shape)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


class DeletionCandidates(NamedTuple):
    """Candidate deletions of ``lengths`` characters at offsets ``starts``.

    Applying them splices ``stream`` at the boundaries in ``seams``. ``written`` holds rows of keys for the
    original n-grams at those boundaries.
    """

    stream: np.ndarray
    seams: np.ndarray
    written: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class CharNgramModel:
    """Language model over a corpus's ``common`` character n-grams. All others occur at most ``rare_up_to`` times."""

    def __init__(self, common: Counts, rare_up_to: int = 0):
        self.common = common
        self.rare_up_to = rare_up_to
        self._rare = None

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the known count for each of the n-gram ``keys``."""
        return (
            self.common.take(keys) + self._rare.take(keys)
            if self._rare
            else self.common.take(keys)
        )

    def open_questions(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices into ``texts`` and the keys of the rare n-grams whose counts may affect their decoding."""
        characters = CharacterBatch(texts, "\n")
        lookups = []
        maybe_unlikely = np.zeros(len(characters.points), bool)
        for candidates in _generate_deletion_candidates(characters):
            original_counts = self.common.take(candidates.written).min(axis=0)
            viable = _all_ngrams_more_frequent(
                candidates,
                original_counts,
                lambda keys: np.maximum(self.common.take(keys), self.rare_up_to),
            )
            maybe_unlikely[
                concat_ranges(candidates.starts[viable], candidates.lengths[viable])
            ] = True
            spliced_keys = (
                _get_boundary_ngrams(
                    candidates.stream, candidates.seams[:, viable], prefix_length
                )
                for prefix_length in range(1, NGRAM_ORDER)
            )
            lookups += [
                (candidates.starts[viable], keys)
                for keys in (*candidates.written[:, viable], *spliced_keys)
            ]
        for start, end in zip(*_find_suspicious_spans(characters, maybe_unlikely)):
            keys = self._remembered_questions(characters.text[start:end])
            lookups.append((np.full(len(keys), start), keys))
        positions, keys = map(np.concatenate, zip(*lookups))
        lookup_table = pa.table(
            {
                "row": characters.text_bounds.searchsorted(positions, "right") - 1,
                "key": keys,
            }
        )
        lookup_table = (
            lookup_table.filter(self.common.take(keys) == 0)
            .group_by(["row", "key"], use_threads=False)
            .aggregate([])
        )
        return lookup_table["row"].to_numpy(), lookup_table["key"].to_numpy()

    def restore(self, texts: pa.Array, rare_counts: Counts | None = None) -> pa.Array:
        """Lowercase ``texts`` and replace each suspicious span with its most likely decoding.

        ``rare_counts`` supplies the counts for the keys returned by :meth:`open_questions`.
        """
        characters, self._rare = CharacterBatch(texts, "\n"), rare_counts
        starts, ends = _find_suspicious_spans(
            characters, self._unlikely_places(characters)
        )
        spans = zip(starts.tolist(), ends.tolist())
        restored = []
        span_counts = np.diff(starts.searchsorted(characters.text_bounds))
        for (cursor, text_end), span_count in zip(
            itertools.pairwise(characters.text_bounds.tolist()), span_counts
        ):
            parts = []
            for start, end in itertools.islice(spans, span_count):
                parts += [
                    characters.text[cursor:start],
                    self._remembered_reading(characters.text[start:end]),
                ]
                cursor = end
            restored.append("".join([*parts, characters.text[cursor : text_end - 1]]))
        return pa.array(restored, texts.type)

    def best_reading(self, span: str) -> str:
        """Decode ``span`` as the lowest-cost path through its lattice. Spans without letters, e.g. numbers, are unchanged.

        The lattice is built lazily and the prefix shared by all paths is flushed to the output, so
        long spans need little memory.
        """
        if not any(map(str.isalpha, span)):
            return span
        # Paths that end in the same characters share a Viterbi state, so only the lowest-cost one is kept.
        paths, output = {" ": (0.0, ())}, io.StringIO()
        for candidates in itertools.chain(build_lattice(span), [[(" ", 0.0)]]):
            next_paths = {}
            for (history, (cost, backpointer)), (
                candidate,
                channel_cost,
            ) in itertools.product(paths.items(), candidates):
                step_cost, state = self._remembered_step(history, candidate)
                total_cost = cost + channel_cost + step_cost
                if state not in next_paths or total_cost < next_paths[state][0]:
                    next_paths[state] = (total_cost, (backpointer, candidate))
            paths = next_paths
            if len(paths) == 1:
                ((history, (cost, backpointer)),) = paths.items()
                output.write(_backtrack_text(backpointer))
                paths[history] = (cost, ())
        output.write(_backtrack_text(min(paths.values(), key=lambda path: path[0])[1]))
        return " ".join(output.getvalue().split())

    def step(self, history: str, candidate: str) -> tuple[float, str]:
        """Return the negative log probability of ``candidate`` given ``history``, and the updated history."""
        cost = 0.0
        for character in "" if candidate == history[-1] == " " else candidate:
            contexts = [history[start:] for start in range(len(history), -1, -1)]
            probability = 1 / ALPHABET_SIZE
            for context in contexts:
                if not (context_count := self._remembered_count(context)):
                    break
                ngram_count = self._remembered_count(context + character)
                probability = (
                    min(ngram_count, context_count) + SMOOTHING * probability
                ) / (context_count + SMOOTHING)
            cost, history = (
                cost - math.log(probability),
                (history + character)[1 - NGRAM_ORDER :],
            )
        return cost, history

    def _unlikely_places(self, characters: CharacterBatch) -> np.ndarray:
        """Return a mask of the gaps and doubled letters whose deletion gives a much more frequent spelling."""
        unlikely = np.zeros(len(characters.points), bool)
        for candidates in _generate_deletion_candidates(characters):
            accepted = _all_ngrams_more_frequent(
                candidates, self.counts(candidates.written).min(axis=0), self.counts
            )
            unlikely[
                concat_ranges(candidates.starts[accepted], candidates.lengths[accepted])
            ] = True
        return unlikely

    def _count(self, ngram: str) -> float:
        key = key_of(ngram)
        return self.common[key] or (self._rare[key] if self._rare else 0.0)

    def _questions(self, span: str) -> np.ndarray:
        transitions = _iter_lattice_ngrams(span if any(map(str.isalpha, span)) else "")
        rare_keys = [np.zeros(0, np.uint64)]
        while chunk := set(itertools.islice(transitions, REMEMBERED)):
            ngrams = {
                transition[start:end]
                for transition in chunk
                for start in range(len(transition))
                for end in (-1, None)
            }
            keys = np.fromiter(map(key_of, ngrams), np.uint64)
            rare_keys.append(keys[self.common.take(keys) == 0])
        return np.concatenate(rare_keys)

    @cached_property
    def _remembered_count(self) -> Callable[[str], float]:
        return lru_cache(REMEMBERED)(self._count)

    @cached_property
    def _remembered_step(self) -> Callable[[str, str], tuple[float, str]]:
        return lru_cache(REMEMBERED)(self.step)

    @cached_property
    def _remembered_reading(self) -> Callable[[str], str]:
        return _memoize_short_inputs(self.best_reading)

    @cached_property
    def _remembered_questions(self) -> Callable[[str], np.ndarray]:
        return _memoize_short_inputs(self._questions)


def _memoize_short_inputs(func: Callable) -> Callable:
    cached_func = lru_cache(REMEMBERED)(func)
    return lambda span: (cached_func if len(span) <= LONGEST_REMEMBERED else func)(span)


def _backtrack_text(backpointer: tuple) -> str:
    parts = []
    while backpointer:
        backpointer, part = backpointer
        parts.append(part)
    return "".join(reversed(parts))


def _generate_deletion_candidates(
    characters: CharacterBatch,
) -> Iterator[DeletionCandidates]:
    """Yield candidates for deleting a gap between letters, one repeated letter, and all repeats in a word."""
    is_letter = characters.classes == LETTER
    stream, (starts, ends) = np.where(
        is_letter, characters.points, ord(" ")
    ), find_true_runs(is_letter)

    gaps = np.flatnonzero(_is_separator_gap(characters, starts, ends))
    left_start, left_end, right_start, right_end = boundaries = np.stack(
        [starts[gaps], ends[gaps], starts[gaps + 1], ends[gaps + 1]]
    )
    suffix_keys = _extend_ngram_keys(
        0, stream, np.maximum(left_end + 1 - NGRAM_ORDER, left_start - 1), left_end + 1
    )
    prefix_keys = _extend_ngram_keys(
        0,
        stream,
        right_start - 1,
        np.minimum(right_start - 1 + NGRAM_ORDER, right_end + 1),
    )
    yield DeletionCandidates(
        stream,
        boundaries,
        np.stack([suffix_keys, prefix_keys]),
        left_end,
        right_start - left_end,
    )

    repeats = np.flatnonzero(is_letter & (stream == np.roll(stream, 1)))
    word_indices = starts.searchsorted(repeats, "right") - 1
    repeat_boundaries = np.stack(
        [starts[word_indices] - 1, repeats, repeats, ends[word_indices] + 1]
    )
    shared_fields = (
        np.stack(
            [
                _get_boundary_ngrams(stream, repeat_boundaries, prefix_length)
                for prefix_length in range(1, NGRAM_ORDER)
            ]
        ),
        repeats,
        np.ones_like(repeats),
    )
    yield DeletionCandidates(
        stream, repeat_boundaries - np.array([[0], [1], [0], [0]]), *shared_fields
    )
    yield DeletionCandidates(
        np.delete(stream, repeats),
        repeat_boundaries - repeats.searchsorted(repeat_boundaries),
        *shared_fields,
    )


def _all_ngrams_more_frequent(
    candidates: DeletionCandidates,
    original_counts: np.ndarray,
    get_counts: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the indices of candidates whose boundary n-grams all exceed ``SUSPICIOUS_RATIO`` times ``original_counts``."""
    remaining = np.arange(len(original_counts))
    for prefix_length in range(NGRAM_ORDER - 1, 0, -1):
        spliced_counts = get_counts(
            _get_boundary_ngrams(
                candidates.stream, candidates.seams[:, remaining], prefix_length
            )
        )
        remaining = remaining[
            spliced_counts
            > SUSPICIOUS_RATIO * np.maximum(original_counts[remaining], 1)
        ]
    return remaining


def _iter_lattice_ngrams(span: str) -> Iterator[str]:
    """Yield each history plus its next character on every path through ``span`` or any substring of it."""
    histories = {" "}
    for candidates in build_lattice(span):
        next_histories = {" "}
        for history, (candidate, _) in itertools.product(histories, candidates):
            for character in "" if candidate == history[-1] == " " else candidate:
                yield history + character
                history = (history + character)[1 - NGRAM_ORDER :]
            next_histories.add(history)
            yield f"{history} "
        histories = next_histories


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their channel costs for each run of identical characters in ``span``."""
    for character, run in itertools.groupby(span):
        run_length = len(list(run))
        letters = (
            character
            if character.isalpha()
            else HOMOGLYPHS.get(character)
            or PUNCTUATION_SUBSTITUTIONS.get(character, "")
        )
        candidates = [
            (
                letter * repeats,
                SUBSTITUTED * (letter != character)
                + STRETCHED * (repeats < run_length),
            )
            for letter in letters
            for repeats in range(1, min(run_length, 2) + 1)
        ]
        if character.isspace() or character in SEPARATOR_CHARS:
            candidates += [(" ", 0.0), ("", INSERTED)]
        elif not character.isalpha():
            candidates.append((" ", STRAY))
        yield candidates


def ngram_counts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a batch's n-gram keys and counts, excluding suspicious spans so the model does not learn obfuscation."""
    padding = NGRAM_ORDER - 1
    characters = CharacterBatch(batch["text"], "\n" * NGRAM_ORDER)
    starts, ends = _find_suspicious_spans(characters)
    is_clean = characters.classes == LETTER
    is_clean[concat_ranges(starts, ends - starts)] = False
    is_counted = is_clean | np.roll(is_clean, 1)
    is_counted[characters.text_bounds[1:, None] - np.arange(1, NGRAM_ORDER)] = True
    stream = np.pad(
        np.where(is_clean, characters.points, ord(" "))[is_counted],
        (padding, 0),
        constant_values=ord(" "),
    )
    keys = [np.zeros(len(stream) + 1, np.uint64)]
    for offset in range(NGRAM_ORDER):
        keys.append(keys[-1][:-1] * GOLDEN_GAMMA + stream[offset:])
    # Equal n-grams share their suffixes, so shorter ones are counted from one position per distinct longer n-gram.
    positions = np.arange(len(stream) - padding)
    counts = None
    for length in range(NGRAM_ORDER, -1, -1):
        encoded = pa.array(
            keys[length][NGRAM_ORDER - length :].take(positions)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.intp)
        representatives = np.empty(len(encoded.dictionary), np.intp)
        representatives[codes] = positions
        positions = representatives
        counts = np.bincount(codes, counts).astype(np.int64)
        yield encoded.dictionary.to_numpy(), counts


def key_of(ngram: str) -> int:
    """Return a polynomial hash of the n-gram's code points, which can be extended one character at a time."""
    key, base = 0, int(GOLDEN_GAMMA)
    for character in ngram:
        key = key * base + ord(character)
    return key & 2**64 - 1


def _extend_ngram_keys(
    keys: np.ndarray | int, stream: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extend each of the n-gram ``keys`` with the corresponding slice of ``stream``."""
    keys = np.zeros(len(starts), np.uint64) + keys
    lengths = ends - starts
    for offset in range(lengths.max(initial=0)):
        keys = np.where(
            offset < lengths,
            keys * GOLDEN_GAMMA + stream.take(starts + offset, mode="wrap"),
            keys,
        )
    return keys


def _get_boundary_ngrams(
    stream: np.ndarray, boundaries: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the key of the n-gram that crosses each boundary with up to ``prefix_length`` characters before it.

    Each column of ``boundaries`` holds the start and end offsets of the two slices of ``stream`` being spliced.
    """
    left_start, left_end, right_start, right_end = boundaries
    keys = _extend_ngram_keys(
        0, stream, np.maximum(left_end - prefix_length, left_start), left_end
    )
    return _extend_ngram_keys(
        keys,
        stream,
        right_start,
        np.minimum(right_start + NGRAM_ORDER - prefix_length, right_end),
    )


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.char.isalpha(all_chars).astype(np.uint8) * LETTER
    classes[np.char.isspace(all_chars)] = BLANK
    for chars, char_class in (
        (HOMOGLYPHS, LOOKALIKE),
        (SEPARATOR_CHARS, SPACER),
        (PUNCTUATION_SUBSTITUTIONS, MARK),
    ):
        classes[list(map(ord, chars))] = char_class
    return classes


def _is_separator_gap(
    characters: CharacterBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each gap between consecutive fragments contains only whitespace and separators."""
    is_separator = (
        (characters.classes == BLANK)
        | (characters.classes == SPACER)
        | (characters.points == ord("*"))
    )
    non_separator_counts = np.cumsum(~is_separator, dtype=np.uint32)
    return non_separator_counts[starts[1:] - 1] == non_separator_counts[ends[:-1] - 1]


def _find_suspicious_spans(
    characters: CharacterBatch, unlikely: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of words with a non-letter, a tripled letter, or three or more spaced-out characters.

    A character flagged in ``unlikely`` also makes its word suspicious. A flagged gap merges the adjacent words
    into one span.
    """
    code_points = characters.points
    classes = characters.classes

    def lag(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, offset)

    def lead(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, -offset)

    is_doubled = code_points == lag(code_points)
    is_tripled = is_doubled & lead(is_doubled)
    in_dollar_run = (code_points == ord("$")) & (
        is_tripled | lag(is_tripled) | lead(is_tripled)
    )
    is_letter_like = (classes == LETTER) | (classes == LOOKALIKE) & ~in_dollar_run
    is_substitution = (classes == MARK) & lead(
        is_letter_like | (classes == MARK) & lead(is_letter_like)
    )
    is_inner_separator = (
        (classes == SPACER) & lag(is_letter_like) & lead(is_letter_like)
    )
    in_word = is_letter_like | is_substitution | is_inner_separator | unlikely
    starts, ends = find_true_runs(is_letter_like)
    is_single_char = ends - starts == 1
    is_spaced_pair = np.pad(
        is_single_char[:-1]
        & is_single_char[1:]
        & _is_separator_gap(characters, starts, ends),
        1,
    )
    gaps = np.flatnonzero(
        is_spaced_pair[1:-1] & (is_spaced_pair[:-2] | is_spaced_pair[2:])
    )
    in_word[concat_ranges(ends[gaps], starts[gaps + 1] - ends[gaps])] = True
    starts, ends = find_true_runs(in_word)
    is_suspicious = in_word & ((classes != LETTER) | is_tripled | unlikely)
    span_indices = np.unique(
        starts.searchsorted(np.flatnonzero(is_suspicious), "right") - 1
    )
    return starts[span_indices], ends[span_indices]
