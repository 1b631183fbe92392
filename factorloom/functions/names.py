"""Helpers for column names that come from user-supplied files."""

from __future__ import annotations

from collections.abc import Iterable


def quote_names(names: Iterable[str]) -> list[str]:
    """Quote column names so they resolve even if they contain dots or backticks."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate
