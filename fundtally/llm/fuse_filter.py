"""A static membership filter (Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters").

A key maps to one slot in each of three consecutive segments, and is reported as present if the XOR
of these slots equals its fingerprint. There are no false negatives, and the false positive rate is
1 in 65,536, at about 18 bits per key.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from fundtally.llm.arrays import mix64

ARITY = 3
OFFSET_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter over 64-bit keys."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        num_keys = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(num_keys, 3.33) + 2.25), OFFSET_BITS)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
        num_slots = (
            max(math.ceil(num_keys * slots_per_key / segment_length), ARITY)
            * segment_length
        )
        attempts = (
            cls(seed, segment_length, np.zeros(num_slots, "<u2"))
            for seed in itertools.count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is false for keys that are definitely not in the set."""
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(self.seed))
        first_segments = (hashes >> 32) * np.uint64(
            len(self.slots) // self.segment_length - ARITY + 1
        ) >> 32
        steps = np.arange(ARITY, dtype=np.uint64)
        offsets = (mix64(hashes)[:, None] >> steps * OFFSET_BITS) % self.segment_length
        slot_indices = (first_segments[:, None] + steps) * self.segment_length + offsets
        return slot_indices.view(np.int64), hashes.astype(np.uint16)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, assign those slots in reverse, and return whether all keys peeled."""
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.arange(len(keys)).repeat(ARITY)
        )
        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, peeled.repeat(ARITY))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        for peeled, assigned_slots in reversed(rounds):
            self.slots[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
        return not key_counts.any()
