"""Cluster word sequences by edit similarity without comparing all pairs.

The similarity of two sequences is one minus their edit distance divided by the longer length. Two
exact filters prune nearly all dissimilar pairs before alignment:

* Count filtering: an edit changes at most ``q`` shingles of ``q`` words (Ukkonen, 1992). A text
  with too many shingles unique to its own cluster cannot be similar to a text in another cluster.
* Prefix filtering: similar texts share most of their words, so their sets of rarest words must
  overlap (Xiao, Wang, Lin and Yu, 2008). Only such pairs are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from factorloom.llm.tasks import sizes_to_bounds, concat_ranges, find_run_starts
from factorloom.llm.words import count_prior_occurrences, mix64, hash_windows
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

SHINGLE_SIZES = (3, 2, 1)
ROUNDING_TOLERANCE = 1e-9

_STRIP_WORDS = 256
_STRIP_CELLS = 1 << 22


def build_labelled_shingles(
    words: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``size``-word shingles, labelled by occurrence, and the shingle count per text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    shingles = hash_windows(mix64(words.astype(np.uint64) + size), size)[
        concat_ranges(bounds[:-1], counts)
    ]
    text_ids = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    return hash_with_occurrences(shingles, text_ids), counts


def hash_with_occurrences(
    shingles: np.ndarray, text_ids: np.ndarray | None = None
) -> np.ndarray:
    """Hash each shingle together with the number of its earlier occurrences in the same text."""
    return mix64(
        shingles
        + count_prior_occurrences(shingles if text_ids is None else shingles + text_ids)
    )


def banded_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_distance``.

    An alignment with ``d`` edits stays within ``d`` cells of the diagonal. A narrow band is tried
    first, and its result determines the band width for a second pass, if one is needed.
    """
    if abs(len(a) - len(b)) > max_distance:
        return None
    a, b = _strip_common_prefix(a, b)
    a, b = _strip_common_prefix(a[::-1], b[::-1])
    band = abs(len(a) - len(b)) + _STRIP_WORDS
    distance = _banded_edit_distance(a, b, band)
    if band < min(distance, max_distance):
        distance = _banded_edit_distance(a, b, min(distance, max_distance))
    return distance if distance <= max_distance else None


def _strip_common_prefix(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prefix_len = np.append(a[: len(b)] != b[: len(a)], True).argmax()
    return a[prefix_len:].copy(), b[prefix_len:].copy()


def _banded_edit_distance(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Compute the edit distance within the band using the bit-parallel algorithm of Myers (1999).

    The bit vectors ``vp`` and ``vn`` encode one column of the DP matrix, marking where the cost
    increases or decreases between consecutive words of ``a[low:high]``. ``top_cost`` is the cost
    just above those rows. The band moves down after each strip of columns.
    """
    low = high = top_cost = vp = vn = 0
    strip_width = max(1, min(_STRIP_WORDS, _STRIP_CELLS // band))
    for start in range(0, len(b), strip_width):
        strip = b[start : start + strip_width]
        new_low = max(start - band, 0)
        new_high = min(start + strip_width + band, len(a))
        vp |= ((1 << new_high - high) - 1) << high - low
        dropped_mask = (1 << new_low - low) - 1
        top_cost += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        vp, vn = vp >> new_low - low, vn >> new_low - low
        low = new_low
        high = new_high
        band_mask = (1 << new_high - new_low) - 1
        for column in np.packbits(
            strip[:, None] == a[low:high], axis=1, bitorder="little"
        ):
            eq = int.from_bytes(column.tobytes(), "little")
            d0 = ((eq & vp) + vp) ^ vp | eq | vn
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            vp = ((vp & d0) << 1 | band_mask ^ (d0 | hp)) & band_mask
            vn = hp & d0 & band_mask
    return top_cost + vp.bit_count() - vn.bit_count() + len(a) - high


def is_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the edit similarity of two sequences is at least ``threshold``.

    The edit distance is computed only if the length and word overlap checks pass.
    """
    max_len = max(len(a), len(b))
    max_distance = math.floor((1 - threshold) * max_len + ROUNDING_TOLERANCE)
    if abs(len(a) - len(b)) > max_distance:
        return False
    sorted_a, sorted_b = np.sort(a), np.sort(b)
    occurrence_idx = np.arange(len(sorted_a)) - sorted_a.searchsorted(sorted_a)
    counts_in_b = sorted_b.searchsorted(sorted_a, "right") - sorted_b.searchsorted(
        sorted_a
    )
    overlap = np.count_nonzero(occurrence_idx < counts_in_b)
    return (
        max_len - overlap <= max_distance
        and banded_distance(a, b, max_distance) is not None
    )


def merge_clusters(
    texts: Sequence[np.ndarray], labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Transitively merge clusters that contain similar texts and return each text's new label.

    A merged cluster takes its smallest label. One text per cluster is first compared with the first
    text, which resolves a simple group of near-duplicates. Texts outside the largest cluster then
    search for candidates, skipping the rest of a cluster after the first match in it.
    """
    labels = labels.copy()

    def merge_if_similar(i: int, j: int) -> None:
        if labels[i] != labels[j] and is_similar(texts[i], texts[j], threshold):
            labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])

    for i in np.unique(labels, return_index=True)[1]:
        merge_if_similar(0, i)
    remaining = np.arange(len(texts))
    for size in SHINGLE_SIZES:
        if len(np.unique(labels[remaining])) > 1:
            remaining = remaining[
                _may_have_match(
                    [texts[i] for i in remaining], labels[remaining], size, threshold
                )
            ]
    _, representatives, sizes = np.unique(
        labels[remaining], return_index=True, return_counts=True
    )
    if len(sizes) < 2:
        return labels

    index = _RareWordIndex([texts[i] for i in remaining], threshold)
    largest_rep = remaining[representatives[sizes.argmax()]]
    searched = np.zeros(len(texts), bool)
    for position, i in enumerate(remaining):
        if labels[i] == labels[largest_rep]:
            continue
        candidates = remaining[index.partners(position)]
        for j in candidates[~searched[candidates] & (labels[candidates] != labels[i])]:
            merge_if_similar(i, j)
            if labels[i] == labels[largest_rep]:
                break
        else:
            searched[i] = True
    return labels


def _group_shingles(
    texts: Sequence[np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id of each labelled shingle, grouped by shingle, and each group's size."""
    lengths = np.array([len(text) for text in texts])
    shingles, counts = build_labelled_shingles(
        np.concatenate(texts), sizes_to_bounds(lengths), size
    )
    order = np.argsort(shingles)
    text_ids = np.repeat(np.arange(len(texts)), counts)[order]
    return text_ids, np.diff(find_run_starts(shingles[order]), append=len(shingles))


def _may_have_match(
    texts: Sequence[np.ndarray], labels: np.ndarray, size: int, threshold: float
) -> np.ndarray:
    text_ids, doc_freqs = _group_shingles(texts, size)
    cluster_ids = labels[text_ids]
    starts = sizes_to_bounds(doc_freqs)[:-1]
    is_single_cluster = np.minimum.reduceat(cluster_ids, starts) == np.maximum.reduceat(
        cluster_ids, starts
    )
    n_unshared = np.bincount(
        text_ids[np.repeat(is_single_cluster, doc_freqs)], minlength=len(texts)
    )
    return n_unshared <= size * (
        (1 - threshold) * np.array([len(text) for text in texts]) + ROUNDING_TOLERANCE
    )


class _RareWordIndex:
    """An inverted index of each text's rarest words, used for prefix filtering.

    Enough words are indexed per text that the allowed edits cannot remove them all.
    """

    def __init__(self, texts: Sequence[np.ndarray], threshold: float) -> None:
        lengths = np.array([len(text) for text in texts])
        text_ids, doc_freqs = _group_shingles(texts, 1)
        word_ids = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        suffix_lengths = np.empty(len(word_ids), np.int64)
        rarest_first = np.lexsort((doc_freqs[word_ids], text_ids))
        suffix_lengths[rarest_first] = np.repeat(lengths, lengths) - concat_ranges(
            0, lengths
        )

        self._needed = threshold * lengths - ROUNDING_TOLERANCE
        in_prefix = suffix_lengths >= self._needed[text_ids]
        self._words = word_ids[in_prefix]
        self._owners = text_ids[in_prefix]
        self._remaining = suffix_lengths[in_prefix]
        self._lists = self._words.searchsorted(np.arange(len(doc_freqs) + 1))
        entries = np.argsort(self._owners, kind="stable")
        self._entries = np.split(entries, np.cumsum(np.bincount(self._owners))[:-1])

    def partners(self, text_id: int) -> np.ndarray:
        """Return a text's candidate matches, in descending order of shared rare word count."""
        entries = self._entries[text_id]
        starts = self._lists[self._words[entries]]
        ends = self._lists[self._words[entries] + 1]
        postings = concat_ranges(starts, ends - starts)
        other_ids = self._owners[postings]
        # The overlap of two texts is bounded by the words remaining from their rarest shared word.
        max_overlap = np.minimum(
            self._remaining[postings],
            np.repeat(self._remaining[entries], ends - starts),
        )
        eligible_ids = other_ids[
            max_overlap >= np.maximum(self._needed[other_ids], self._needed[text_id])
        ]
        candidates, shared_counts = np.unique(eligible_ids, return_counts=True)
        return candidates[np.argsort(-shared_counts, kind="stable")]
