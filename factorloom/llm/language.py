"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample. Encoding a
phrase costs ``log2(sample length)`` bits, so the phrase count estimates the cross entropy, and the
language that needs the fewest bits is predicted. A suffix automaton of the sample finds the phrases
with one table lookup per byte.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.llm.frames import draw
from factorloom.llm.tasks import (
    sizes_to_bounds,
    cache_per_worker,
    to_strings,
    make_text_udf,
)
from factorloom.llm.words import LETTER, SIGN, classify_code_points, to_code_points
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_LANE = 512
_RUN_UP = 96
_PADDING = b"\0"
_INVALID_UTF8_BYTE = 255
_MIN_TEXTS = 32
_SPACE = ord(" ")
# Raw phrase costs are overconfident, so it takes this many bits to double a language's odds.
_BITS_PER_DOUBLING = 6.0


def has_letter(text_column: str) -> Column:
    """Check whether a text column contains at least one Unicode letter."""
    return F.col(text_column).rlike(_LETTER_PATTERN)


def normalize(texts: Sequence[str]) -> list[bytes]:
    """Case-fold each text, collapse runs of non-letters to one space, and encode as UTF-8."""
    code_points, text_starts = to_code_points([text.casefold() for text in texts])
    classes = classify_code_points(code_points)
    is_letter = (classes == LETTER) | (classes == SIGN)
    keep_mask = is_letter | np.roll(is_letter, 1)
    code_points = np.where(is_letter, code_points, _SPACE)
    code_points[text_starts - 1], keep_mask[text_starts - 1] = ord("\n"), True
    lines = (
        code_points[keep_mask].tobytes().decode("utf-32-le").encode().split(b"\n")[1:-1]
    )
    return [b" %b " % line.rstrip() for line in lines]


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton of ``text`` and return its transitions. State 0 is the start."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        lengths.append(lengths[state] + 1)
        suffix_links.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        lengths.append(lengths[state] + 1)
        suffix_links.append(suffix_links[target])
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions


class ByteColumns(NamedTuple):
    """Texts split into fixed-size byte columns (lanes). Text ``i`` starts at lane ``firsts[i]``."""

    columns: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> ByteColumns:
        """Pack one or more normalized texts into lanes, with padding after each text."""
        lengths = np.array([len(text) for text in texts])
        lane_counts = lengths // _LANE + 1
        padded = b"".join(
            text.ljust(n * _LANE, _PADDING) for text, n in zip(texts, lane_counts)
        )
        columns = np.frombuffer(padded, np.uint8).reshape(-1, _LANE).T.copy()
        return cls(columns, sizes_to_bounds(lane_counts)[:-1], lengths)


class CrossParser:
    """One language's suffix automaton, with its transition table compressed by row displacement.

    Most states have a single transition, so dense rows would be nearly empty (Tarjan and Yao, 1979).
    A state is identified by its row offset. Each entry stores the next state and the input byte,
    which distinguishes it from other rows' entries. State 0 has no transitions, so the next byte
    starts a new phrase.
    """

    def __init__(self, sample: bytes) -> None:
        transitions = build_suffix_automaton(sample)
        offsets, offset, occupied_mask = [], 0, 0
        for row in transitions:
            row_mask = sum(1 << byte for byte in row)
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
            while occupied_mask & row_mask:
                offset = offset + 1
                occupied_mask = occupied_mask >> 1
            occupied_mask |= row_mask
            offsets.append(offset)
        self._table = np.full(offset + 256, _INVALID_UTF8_BYTE, np.int64)
        for offset, row in zip(offsets, transitions):
            for byte, target in row.items():
                self._table[offset + byte] = offsets[target] << 8 | byte
        self._restarts = np.array(
            [
                offsets[transitions[0][b]] if b in transitions[0] else 0
                for b in range(256)
            ]
        )
        self.phrase_bits = np.log2(len(sample))

    def phrases(self, lanes: ByteColumns) -> np.ndarray:
        """Count the phrases in each text, with the same result as a sequential parse.

        Parsing is vectorized across lanes. Parses that start at nearby offsets converge quickly, so
        a warm-up over the end of the previous lane nearly always predicts a lane's start state.
        The few mispredicted lanes are then reparsed sequentially.
        """
        columns = lanes.columns
        warmup = self._advance(np.zeros(columns.shape[1], np.int64), columns[-_RUN_UP:])
        start_states = np.roll(warmup[0], 1)
        end_states, match_counts = self._advance(start_states, columns)
        for lane in np.flatnonzero(start_states != np.roll(end_states, 1)).tolist():
            while (
                lane < len(start_states) and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                end_states[lane], match_counts[lane] = self._advance_one(
                    start_states[lane], columns[:, lane]
                )
                lane += 1
        # Every byte either matches a transition or starts a new phrase.
        return lanes.lengths - np.add.reduceat(match_counts, lanes.firsts)

    def _advance(
        self, states: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.empty(columns.shape, bool)
        for symbols, is_match in zip(columns, matches):
            entries = self._table.take(states + symbols)
            np.equal(entries.astype(np.uint8), symbols, out=is_match)
            states = np.where(is_match, entries >> 8, self._restarts.take(symbols))
        return states, matches.sum(axis=0)

    def _advance_one(
        self, start_state: np.integer, column: np.ndarray
    ) -> tuple[int, int]:
        table = self._table.data
        restarts = self._restarts.data
        state = int(start_state)
        match_count = 0
        for byte in column.tolist():
            if (entry := table[state + byte]) & 255 == byte:
                state, match_count = entry >> 8, match_count + 1
            else:
                state = restarts[byte]
        return state, match_count


class _LanguageScorer:
    """Scores texts against every language and returns the best match for each."""

    def __init__(self, samples: Mapping[str, bytes]) -> None:
        self._names = np.array(list(samples))
        self._parsers = [CrossParser(sample) for sample in samples.values()]
        self._seen = bytes(set().union(*samples.values()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalized = normalize(to_strings(texts))
        lanes = ByteColumns.of(normalized)
        bits = np.array(
            [parser.phrases(lanes) * parser.phrase_bits for parser in self._parsers]
        )
        min_bits = bits.min(axis=0)

        confidence = 1 / np.exp2((min_bits - bits) / _BITS_PER_DOUBLING).sum(axis=0)
        unseen_bytes = np.array(
            [len(text.translate(None, self._seen)) for text in normalized]
        )
        letter_bytes = np.array(
            [max(len(text) - text.count(b" "), 1) for text in normalized]
        )
        contains_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        fields = {
            "lang": np.where(
                contains_letter, self._names[bits.argmin(axis=0)], UNDETERMINED
            ),
            "score": np.where(
                contains_letter, confidence * (1 - unseen_bytes / letter_bytes), 0.0
            ),
            "bits_per_byte": pa.array(
                min_bits / [len(text) for text in normalized], mask=~contains_letter
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model holding one normalized text sample per language."""

    samples: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_texts: int = 400,
        sample_chars: int = 80_000,
        max_languages: int = 200,
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

        Each language's sample has at most ``sample_texts`` distinct, untruncated texts, selected by
        hash. It is limited to ``sample_chars`` characters but always includes at least one text.
        Texts long enough to dominate the sample are ranked last. Raises ``ValueError`` if there are
        more than ``max_languages`` languages.
        """
        valid_docs = (
            labelled_docs.select("lang", "text").dropna().filter(has_letter("text"))
        )
        text_counts = (
            valid_docs.groupBy("lang")
            .agg(F.approx_count_distinct("text"))
            .take(max_languages + 1)
        )
        if len(text_counts) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        if not text_counts:
            return cls({})

        # Oversample so that sampling variance does not leave a language with too few texts.
        oversample_size = 2 * sample_texts + 30
        fractions = F.create_map(
            *(F.lit(x) for lang, n in text_counts for x in (lang, oversample_size / n))
        )
        length = F.length("text")
        length_penalty = F.greatest(length, F.lit(sample_chars // _MIN_TEXTS))
        window = Window.partitionBy("lang").orderBy(length_penalty, draw("text"))
        row_number = F.row_number().over(window)
        cumulative_chars = F.sum(length).over(window)
        in_sample = (row_number == 1) | (
            (row_number <= sample_texts) & (cumulative_chars <= sample_chars)
        )
        sampled_docs = (
            valid_docs.filter(draw("text") < fractions[F.col("lang")])
            .distinct()
            .select("lang", F.when(in_sample, row_number).alias("number"), "text")
            .dropna()
        )
        texts_by_lang: dict[str, list[str]] = {}
        for lang, _, text in sorted(sampled_docs.collect()):
            texts_by_lang.setdefault(lang, []).append(text)
        return cls(
            {
                lang: normalize([" ".join(texts)])[0]
                for lang, texts in texts_by_lang.items()
            }
        )

    def predict(self, text: str | Column) -> Column:
        """Predict a text's language as a struct of ``lang``, ``score`` and ``bits_per_byte``.

        The score, from 0 to 1, is the predicted language's probability times the fraction of letter
        bytes seen in training. Ties are broken by language name. Null texts and texts without
        letters get ``und`` with score 0, as do all texts if the model is empty. Each row is scored
        independently on its full text, regardless of length.
        """
        schema = "struct<lang: string, score: double, bits_per_byte: double>"
        samples = dict(sorted(self.samples.items()))
        if not samples:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(None)).cast(schema)
        get_scorer = cache_per_worker(
            SparkSession.active(), lambda: _LanguageScorer(samples)
        )
        return make_text_udf(lambda texts: get_scorer()(texts), schema)(text)

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose ``text`` is in one of ``languages`` (default: all in the model)."""
        prediction = self.predict("text")
        allowed_languages = list(
            self.samples.keys() - {UNDETERMINED} if languages is None else languages
        )
        return docs.filter(
            prediction["lang"].isin(allowed_languages)
            & (prediction["score"] >= min_score)
        )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out 25% from training to measure accuracy."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.bits_per_byte",
    )
