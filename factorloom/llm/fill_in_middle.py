"""Fill-in-the-middle examples (Bavarian et al., 2022), split at token boundaries by a learned index.

Token offsets grow almost linearly with token rank. A text's *boundary index* stores a piecewise
linear approximation with bounded error (Ferragina and Vinciguerra, 2020) and a one-byte residual
per boundary. A split offset is predicted from its segment and corrected with the residual. Only
fitting needs Python; a stored index can be reused for any number of epochs, each with its own seed,
using only column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.tasks import (
    to_binary_array,
    sizes_to_bounds,
    concat_ranges,
    runs,
    to_strings,
    make_text_udf,
)
from factorloom.llm.words import to_code_points
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

PLAIN, PSM, SPM = "plain", "psm", "spm"
MAX_RESIDUAL = 127

_INDEX_SCHEMA = """struct<n: bigint, segments: array<struct<rank: bigint, offset: bigint, slope: double>>,
    residuals: binary>"""
_MAX_SEGMENT_LENGTH = 1 << 16
_ADDED_COLUMNS = ["n", "form", "prefix_chars", "middle_chars", "output"]


def fit_segments(
    offsets: np.ndarray, breakpoints: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit linear segments and return their starts, their slopes and the residual of every offset.

    A segment interpolates between its first and last offsets and never crosses a breakpoint.
    Segments with an absolute residual above ``max_error`` are split in half.
    """
    residuals = np.empty(len(offsets), np.int8)
    slope_by_start = {}
    initial_starts = np.union1d(
        breakpoints, np.arange(0, len(offsets), _MAX_SEGMENT_LENGTH)
    )
    lengths = np.diff(initial_starts, append=len(offsets))
    stack = [
        (initial_starts[batch], lengths[batch])
        for batch in runs(lengths, _MAX_SEGMENT_LENGTH)
    ]
    while stack:
        starts, sizes = stack.pop()
        slopes = (offsets[starts + sizes - 1] - offsets[starts]) / np.maximum(
            sizes - 1, 1
        )
        steps = concat_ranges(0, sizes)
        origins = np.repeat(starts, sizes)
        predicted = offsets[origins] + (steps * np.repeat(slopes, sizes)).astype(
            np.int64
        )
        residuals[origins + steps] = errors = offsets[origins + steps] - predicted
        fits = (
            np.maximum.reduceat(np.abs(errors), sizes_to_bounds(sizes)[:-1])
            <= max_error
        )
        slope_by_start.update(zip(starts[fits].tolist(), slopes[fits].tolist()))
        if not fits.all():
            starts, sizes, half_sizes = starts[~fits], sizes[~fits], sizes[~fits] // 2
            stack.append(
                (
                    np.append(starts, starts + half_sizes),
                    np.append(half_sizes, sizes - half_sizes),
                )
            )
    starts, slopes = map(np.array, zip(*sorted(slope_by_start.items())))
    return starts, slopes, residuals


def build_boundary_index(text: str | Column, max_error: int = MAX_RESIDUAL) -> Column:
    """Build the token boundary index of a full text, with the token count in field ``n``.

    A token is a run of ASCII letters or any other single character. Null is treated as empty text.
    """
    if not 0 <= max_error <= MAX_RESIDUAL:
        raise ValueError(f"max_error must lie between 0 and {MAX_RESIDUAL}")

    def index_batch(texts: pa.Array) -> pa.Array:
        code_points, text_starts = to_code_points(to_strings(texts))
        is_letter = (code_points | 0x20) - ord("a") < 26
        # The separator space after each text also starts a token, which gives the end offset.
        offsets = np.flatnonzero(~(is_letter[1:] & is_letter[:-1])) + 1
        bounds = offsets.searchsorted(text_starts)
        starts, slopes, residuals = fit_segments(offsets, bounds[:-1], max_error)
        text_indices = bounds.searchsorted(starts, "right") - 1
        segment_fields = [
            starts - bounds[text_indices],
            offsets[starts] - text_starts[text_indices],
            slopes,
        ]
        segments = pa.StructArray.from_arrays(
            segment_fields, ["rank", "offset", "slope"]
        )
        fields = {
            "n": np.diff(bounds) - 1,
            "segments": pa.ListArray.from_arrays(starts.searchsorted(bounds), segments),
            "residuals": to_binary_array(
                residuals.view(np.uint8) + MAX_RESIDUAL, bounds
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return make_text_udf(index_batch, _INDEX_SCHEMA)(text)


def offset_after(index: Column, num_tokens: Column) -> Column:
    """Return the character offset after the first ``num_tokens`` tokens (0 to ``n``) of a text."""
    segment = F.element_at(
        F.filter(index["segments"], lambda segment: segment["rank"] <= num_tokens), -1
    )
    predicted = segment["offset"] + F.floor(
        (num_tokens - segment["rank"]) * segment["slope"]
    )
    residual = F.conv(
        F.hex(F.substring(index["residuals"], num_tokens + 1, 1)), 16, 10
    ).cast("bigint")
    return predicted + residual - MAX_RESIDUAL


@dataclass(frozen=True)
class FillInMiddle:
    """Transforms texts into fill-in-the-middle (FIM) training examples.

    ``percent`` is the percentage of texts that are split at two token boundaries, with the middle
    moved to the end. Of those, ``suffix_first_percent`` use the ``spm`` format and the rest ``psm``.
    All random choices are derived from ``seed`` and the document id, so runs are deterministic.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        # Reject overlapping sentinels: one could combine with adjacent text to form another.
        for (i, a), (j, b) in product(enumerate(self._marks), repeat=2):
            if (i != j and a in b) or any(
                b.startswith(a[start:]) for start in range(1, len(a))
            ):
                raise ValueError(f"the marks {a!r} and {b!r} overlap")

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def apply(self, docs: DataFrame, index: str | None = None) -> DataFrame:
        """Add ``n`` (token count), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

        ``index`` names a column holding the result of ``build_boundary_index`` for ``text``; if
        omitted, the index is built on the fly. Texts are never truncated. Texts that are empty, null
        (treated as empty) or already contain a sentinel stay plain, and plain rows have null lengths.
        A null id is hashed as the empty string, and rows with equal ids get the same random values.
        Returns one row per input row, so empty input returns no rows. Existing columns with the
        same names are replaced.
        """
        hash_key = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")
        )
        indexed_docs = docs.drop(*_ADDED_COLUMNS).select(
            F.struct("*").alias("row"),
            F.coalesce("text", F.lit("")).alias("text"),
            (F.col(index) if index else build_boundary_index("text")).alias("index"),
            F.sha2(hash_key, 256).alias("digest"),
        )
        text, n = F.col("text"), F.col("index.n")
        split_hash_a, split_hash_b, sample_hash, form_hash = (
            F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("bigint")
            for i in range(4)
        )
        is_plain = (n == 0) | (sample_hash % 100 >= self.percent)
        for sentinel in self._marks:
            is_plain |= text.contains(sentinel)
        is_suffix_first = form_hash % 100 < self.suffix_first_percent
        form = F.when(is_plain, PLAIN).when(is_suffix_first, SPM).otherwise(PSM)
        split_points = split_hash_a % (n + 1), split_hash_b % (n + 1)
        with_splits = indexed_docs.withColumns(
            {
                "form": form,
                "low": F.least(*split_points),
                "high": F.greatest(*split_points),
            }
        )

        is_split = F.col("form") != PLAIN
        low = F.col("low")
        high = F.col("high")
        offsets = {
            name: offset_after(F.col("index"), F.col(name)) for name in ("low", "high")
        }
        with_offsets = with_splits.withColumns(
            {name: F.when(is_split, offset) for name, offset in offsets.items()}
        )
        prefix = F.concat(F.lit(self.prefix_mark), F.substr(text, F.lit(1), low))
        middle = F.concat(F.lit(self.middle_mark), F.substr(text, low + 1, high - low))
        suffix = F.concat(F.lit(self.suffix_mark), F.substr(text, high + 1))
        output = _select_by_form(
            F.concat(prefix, suffix, middle), F.concat(suffix, prefix, middle), text
        )
        new_columns = [n, F.col("form"), low, high - low, output]
        return with_offsets.select(
            "row.*",
            *(value.alias(name) for name, value in zip(_ADDED_COLUMNS, new_columns)),
        )

    def restored(self) -> Column:
        """Reconstruct the original text using only the ``output`` and ``form`` columns."""
        output = F.col("output")

        def extract_between(opening: str, closing: str) -> Column:
            return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

        p, s, m = self._marks
        middle = F.substring_index(output, m, -1)
        from_psm = F.concat(extract_between(p, s), middle, extract_between(s, m))
        return _select_by_form(
            from_psm,
            F.concat(extract_between(p, m), middle, extract_between(s, p)),
            output,
        )


def _select_by_form(psm: Column, spm: Column, plain: Column) -> Column:
    return (
        F.when(F.col("form") == PSM, psm)
        .when(F.col("form") == SPM, spm)
        .otherwise(plain)
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's FIM metadata and SHA-256 digests of its output and restored text."""
    fim = FillInMiddle()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return fim.apply(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fim.restored(), 256).alias("restored_sha256"),
    )
