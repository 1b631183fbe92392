"""Store counts for 128-bit keys in under six bytes each, indexed by a minimal perfect hash.

The hash is a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017). A key that hashes
to a cell without a collision sets that bit, and colliding keys fall through to the next level. A
key's slot is the number of set bits before its own, so ``n`` keys map to slots 0 to ``n - 1``. The
keys are not stored; a fingerprint in each slot is used to reject unknown keys.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from factorloom.llm.tasks import sizes_to_bounds
from factorloom.llm.words import mix64
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

KEY_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])

_CELLS_PER_KEY = 2
_OVERFLOW_COUNT = 255


class CountTable(NamedTuple):
    """Perfect hash table with a fingerprint and a one-byte count per slot.

    Large counts are stored in separate overflow arrays.
    """

    levels: np.ndarray
    bits: np.ndarray
    set_before: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray
    large_slots: np.ndarray
    large_counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountTable:
        """Build a table from one or more distinct keys and their counts."""
        bit_arrays = []
        cells = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        offset = 0
        while len(pending):
            width = 64 * -(-_CELLS_PER_KEY * len(pending) // 64)
            level_cells = _hash_to_cells(keys[pending], len(bit_arrays), width)
            bit_arrays.append(np.bincount(level_cells, minlength=width) == 1)
            cells[pending], offset = offset + level_cells, offset + width
            pending = pending[~bit_arrays[-1][level_cells]]
        bits = np.packbits(np.concatenate(bit_arrays), bitorder="little").view("<u8")
        slot_order = np.argsort(cells)
        counts = counts[slot_order]
        return cls(
            sizes_to_bounds([len(array) for array in bit_arrays]),
            bits,
            sizes_to_bounds(np.bitwise_count(bits)).astype(np.uint32),
            _fingerprints(keys[slot_order]),
            np.minimum(counts, _OVERFLOW_COUNT).astype(np.uint8),
            np.flatnonzero(counts >= _OVERFLOW_COUNT),
            counts[counts >= _OVERFLOW_COUNT],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to an arbitrary slot or to -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, width in enumerate(np.diff(self.levels).tolist()):
            if not len(pending):
                break
            word_indices, bit_offsets = np.divmod(
                self.levels[level] + _hash_to_cells(keys[pending], level, width), 64
            )
            prefix_bits = self.bits[word_indices] << (63 - bit_offsets).astype(
                np.uint64
            )
            hit = prefix_bits >> 63 == 1
            slots[pending[hit]] = (
                self.set_before[word_indices[hit]]
                + np.bitwise_count(prefix_bits[hit])
                - 1
            )
            pending = pending[~hit]
        return slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's exact count, or 0 for an unknown key.

        The false positive rate for unknown keys is about one in four billion.
        """
        slots = self.slots(keys)
        is_known = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(keys))
        counts = self.counts[slots].astype(np.int64) * is_known
        is_overflow = counts == _OVERFLOW_COUNT
        counts[is_overflow] = self.large_counts[
            self.large_slots.searchsorted(slots[is_overflow])
        ]
        return counts

    def to_bytes(self) -> bytes:
        """Serialize the table in NumPy's ``.npz`` format."""
        archive = io.BytesIO()
        np.savez(archive, **self._asdict())
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountTable:
        """Deserialize a table written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))


def _hash_to_cells(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return (mix64(mix64(keys["low"] + level) ^ keys["high"]) % width).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys["low"].astype(np.uint32)
