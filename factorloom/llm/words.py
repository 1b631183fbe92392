"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of letters and marks, a run of digits, or a single character from a script written
without spaces. All other characters are separators, and texts are case-folded before hashing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from factorloom.llm.tasks import sizes_to_bounds, concat_ranges, find_run_starts, runs
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

OTHER, LETTER, DIGIT, SIGN = range(4)

# Thai, kana and the blocks of Han ideographs.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0E80),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x33500),
]
_UNICODE_CATEGORIES = np.array(
    [unicodedata.category(chr(code_point)) for code_point in range(0x33501)]
)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
# Approximate chunk size in characters, to bound arrays that use eight bytes per character.
_STRETCH = 1 << 20


def _build_char_classes() -> np.ndarray:
    classes = (
        np.isin(_UNICODE_CATEGORIES.astype("U1"), ["L", "M"]).astype(np.uint8) * LETTER
    )
    for start, end in _UNSPACED_SCRIPT_RANGES:
        classes[start:end] *= SIGN
    classes[_UNICODE_CATEGORIES == "Nd"] = DIGIT
    return classes


# Index with ``take(code_points, mode="clip")``: no code point beyond the table is a letter.
CHAR_CLASSES = _build_char_classes()
IS_UPPER = _UNICODE_CATEGORIES == "Lu"
IS_LOWER = _UNICODE_CATEGORIES == "Ll"


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the joined code points, with a space around each text, and the text start offsets."""
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(joined, "<u4"), sizes_to_bounds(lengths + 1) + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    low_powers = np.cumprod(np.full(1024, base, np.uint64))
    return np.outer(
        np.cumprod(np.full(count // 1024 + 1, low_powers[-1])), low_powers
    ).ravel()[:count]


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``values[start:end]`` regardless of position. Spans must be sorted and disjoint."""
    hashes = np.empty(len(starts), np.uint64)
    for batch in runs(np.diff(starts, append=len(values)), _STRETCH):
        offset = starts[batch.start]
        chunk = values[offset : ends[batch.stop - 1]]
        local_starts = starts[batch] - offset
        local_ends = ends[batch] - offset
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(chunk)) * chunk, out=prefix_sums[1:])
        hashes[batch] = mix64(
            (prefix_sums[local_ends] - prefix_sums[local_starts])
            * _powers(_HASH_BASE_INVERSE, len(chunk))[local_starts]
        )
    return hashes


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` values. The values must already be hashes."""
    n_windows = max(len(values) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(size):
        hashes += values[shift : shift + n_windows]
        hashes *= _HASH_BASE
    return hashes


def count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each value. Only duplicates need a stable sort."""
    order = np.argsort(values)
    ties = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    dup_indices = np.flatnonzero(is_duplicate)
    dup_indices = dup_indices[np.argsort(values[dup_indices], kind="stable")]
    occurrences = np.zeros(len(values), np.uint64)
    occurrences[dup_indices] = concat_ranges(
        0, np.diff(find_run_starts(values[dup_indices]), append=len(dup_indices))
    )
    return occurrences


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point as ``LETTER``, ``DIGIT``, ``SIGN`` or ``OTHER``."""
    chunks = np.split(code_points, range(_STRETCH, len(code_points), _STRETCH))
    return np.concatenate([CHAR_CLASSES.take(chunk, mode="clip") for chunk in chunks])


def _word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    classes = classify_code_points(code_points)
    prev_class, next_class = classes[:-1], classes[1:]
    is_boundary = (prev_class != next_class) | (next_class == SIGN)
    return (
        np.flatnonzero(is_boundary & (next_class != OTHER)) + 1,
        np.flatnonzero(is_boundary & (prev_class != OTHER)) + 1,
    )


class TokenizedTexts:
    """Word hashes of several texts in one array. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.texts = texts
        casefolded, text_offsets = to_code_points([text.casefold() for text in texts])
        starts, ends = _word_spans(casefolded)
        self.hashes = hash_spans(casefolded, starts, ends)
        self.bounds = starts.searchsorted(text_offsets)

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    @cached_property
    def layout(self) -> TokenOffsets:
        """Word offsets in the original texts, since case folding can change a word's length."""
        return TokenOffsets(self.texts)


class TokenOffsets:
    """Offsets into ``points`` for each text's start and each word's start and end."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.points, self.origins = to_code_points(texts)
        self.starts, self.ends = _word_spans(self.points)


class HashSet:
    """A small set of hashes optimized for bulk membership tests."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._members = np.unique(hashes)
        self._occupied = np.zeros(1 << 18, bool)
        self._occupied[hashes >> 46] = True

    def positions_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the given hashes that are in the set."""
        candidates = np.flatnonzero(self._occupied[(hashes >> 46).view(np.int64)])
        nearest = self._members.take(
            self._members.searchsorted(hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]
