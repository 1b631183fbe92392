"""Brute-force reference implementations of the operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import regex


def edit_distance(a: Sequence, b: Sequence) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def is_similar(a: Sequence, b: Sequence) -> bool:
    max_length = max(len(a), len(b))
    overlap = (Counter(a) & Counter(b)).total()
    return 5 * overlap >= 4 * max_length and (
        a == b or 5 * edit_distance(a, b) <= max_length
    )


def duplicate_classes(texts: dict[int, str | None]) -> dict[int, int]:
    tokens = {
        i: regex.findall(r"\pL+|\d+", (text or "").casefold())
        for i, text in texts.items()
    }

    def is_duplicate(i: int, j: int) -> bool:
        if min(len(tokens[i]), len(tokens[j])) < 5:
            return (tokens[i] or texts[i] or "") == (tokens[j] or texts[j] or "")
        return is_similar(tokens[i], tokens[j])

    return components(
        texts, [pair for pair in combinations(texts, 2) if is_duplicate(*pair)]
    )
