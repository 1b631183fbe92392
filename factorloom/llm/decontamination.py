"""Detect benchmark contamination in a corpus, even when numbers, names and units are substituted.

Documents and benchmark items are tokenized twice: verbatim, and as templates in which numbers,
names and units are typed slots. Each variant is split into hashed token windows (n-grams). The
windows are joined on their hash and aligned matches are merged into passages. A passage is reported
if it overlaps enough of the item and binds the item's slots consistently.

The join size stays linear in the corpus size. A Bloom filter discards nearly all corpus windows
before the join, and both identically worded items and repeated windows in an item are deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore
from factorloom.llm.tasks import (
    Columns,
    sizes_to_bounds,
    map_batches,
    cache_per_worker,
    split_batches,
    to_strings,
)
from factorloom.llm.words import (
    CHAR_CLASSES,
    DIGIT,
    IS_LOWER,
    IS_UPPER,
    HashSet,
    TokenizedTexts,
    count_prior_occurrences,
    mix64,
    hash_spans,
    hash_windows,
)
from factorloom.operators.vectors import Batches, register_pickle_by_value
from factorloom.sources.scratch import materialize_with_size, self_cleaning

register_pickle_by_value(__name__)

LITERAL, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3

_TOKENIZED_ITEMS_SCHEMA = """item_id bigint, templated boolean, wording bigint, size int,
    keys array<bigint>, originals array<bigint>"""
_HITS_SCHEMA = """doc_id bigint, key bigint, position int, occurrence int,
    start bigint, end bigint, slots array<bigint>"""
_ITEMS_PER_TASK = 20_000
_BLOOM_SHIFTS = (16, 22, 28, 34)
_BLOOM_ADDRESS_BITS = (16, 23)  # Filter size ranges from 512 KB to 64 MB.


def _build_lexicon(words: str) -> HashSet:
    return HashSet(TokenizedTexts([words]).hashes)


_NUMBER_WORDS = _build_lexicon(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen"""
)
# Units of length, mass, volume, time, money and proportion.
_UNIT_WORDS = _build_lexicon(
    """millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet yard yards mile miles mm cm km mph
    gram grams kilogram kilograms ounce ounces pound pounds ton tons mg kg oz lb lbs
    liter liters litre litres gallon gallons pint pints cup cups ml
    seconds minute minutes hour hours day days week weeks month months year years
    dollar dollars cent cents euro euros yen yuan rupee rupees usd eur percent degree degrees"""
)
# Treated as units only when they directly follow a number.
_UNIT_SYMBOLS = _build_lexicon("m ft yd mi g t l s sec second min h hr hrs")
# Words that are capitalized at the start of a sentence but are not names.
_SENTENCE_STARTERS = _build_lexicon(
    """the an this that these those there each every all some he she it we you they his her its
    their our my if when while after before then now later today yesterday since because so but and
    or in on at for from to with by of as how what which who where why is are was were do does did
    can could would find compute calculate suppose given let"""
)
_NAME_SEPARATORS = [ord(char) for char in " -"]
_NUMBER_SEPARATORS = [ord(char) for char in " -.,:/"]
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))


@dataclass(frozen=True)
class Tokens:
    """One tokenization of a batch of texts. Text ``i`` has the tokens ``bounds[i]:bounds[i + 1]``.

    ``slots`` is 0 for a literal word. Otherwise it is a hash of the value the placeholder replaces,
    with the slot's kind in the ``KIND_MASK`` bits. A token spans the words from its entry in
    ``first_words`` up to the next entry.
    """

    hashes: np.ndarray
    slots: np.ndarray
    first_words: np.ndarray
    bounds: np.ndarray


# Takes window keys and returns the indices of those that may occur in the benchmark.
KeyFilter = Callable[[np.ndarray], np.ndarray]


def tokenize_verbatim(words: TokenizedTexts) -> Tokens:
    """Emit one literal token per word, for case-insensitive matching of exact copies."""
    n_words = len(words.hashes)
    return Tokens(
        words.hashes, np.zeros(n_words, np.uint64), np.arange(n_words + 1), words.bounds
    )


def tokenize_templated(words: TokenizedTexts) -> Tokens:
    """Replace numbers, names and units with slots. "1,250.5" and "Mary Ann" are one slot each."""
    kinds = _classify_words(words)
    first_words = np.append(np.flatnonzero(~_continues_slot(words, kinds)), len(kinds))
    kinds = kinds[first_words[:-1]]
    hashes = words.hashes[first_words[:-1]]
    slot_idx = np.flatnonzero(kinds)
    value_hashes = hash_spans(
        words.hashes, first_words[slot_idx], first_words[slot_idx + 1]
    )
    slots = np.zeros(len(hashes), np.uint64)
    slots[slot_idx] = value_hashes << KIND_MASK.bit_length() | kinds[slot_idx]
    hashes[slot_idx] = _PLACEHOLDERS[kinds[slot_idx]]
    return Tokens(hashes, slots, first_words, first_words.searchsorted(words.bounds))


def _classify_words(words: TokenizedTexts) -> np.ndarray:
    code_points = words.layout.points
    starts = words.layout.starts
    first_char = code_points[starts]
    second_char = code_points[starts + 1]
    is_capitalized = IS_UPPER.take(first_char, mode="clip") & IS_LOWER.take(
        second_char, mode="clip"
    )
    kinds = is_capitalized.astype(np.uint8) * NAME
    kinds[_SENTENCE_STARTERS.positions_in(words.hashes)] = LITERAL
    kinds[CHAR_CLASSES.take(first_char, mode="clip") == DIGIT] = NUMBER
    kinds[_NUMBER_WORDS.positions_in(words.hashes)] = NUMBER
    kinds[_UNIT_WORDS.positions_in(words.hashes)] = UNIT
    symbol_idx = np.setdiff1d(_UNIT_SYMBOLS.positions_in(words.hashes), words.bounds)
    kinds[symbol_idx[kinds[symbol_idx - 1] == NUMBER]] = UNIT
    return kinds


def _continues_slot(words: TokenizedTexts, kinds: np.ndarray) -> np.ndarray:
    layout = words.layout
    candidates = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)) + 1
    candidates = np.setdiff1d(
        candidates[layout.starts[candidates] == layout.ends[candidates - 1] + 1],
        words.bounds,
    )
    separators = layout.points[layout.ends[candidates - 1]]
    is_continuation = np.zeros(len(kinds), bool)
    is_continuation[candidates] = np.where(
        kinds[candidates] == NAME,
        np.isin(separators, _NAME_SEPARATORS),
        np.isin(separators, _NUMBER_SEPARATORS),
    )
    return is_continuation


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` tokens or a ``min_coverage``
    fraction of the item. Their alignment may shift by up to ``max_drift`` inserted or deleted
    tokens at a time. A window shared by ``n`` differently worded items has weight ``1 / n``, so a
    common instruction prefix does not count as a leak. A passage with substituted values must also
    match at least ``min_literals`` literal words.

    An item shorter than a window must match in full. An item with fewer than ``min_quoted_tokens``
    tokens could occur in ordinary text by chance, so it must match the entire document.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_literals: int = 3
    min_quoted_tokens: int = 5
    max_drift: int = 4


@self_cleaning
def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per passage of ``docs`` (doc_id, text) that matches an item (item_id, text).

    The columns are ``doc_id``, ``item_id``, ``start`` and ``end`` in code points, the item's
    ``coverage``, and whether the passage is ``reparameterized``. Each name or unit in the item must
    be substituted consistently, and distinct names must stay distinct. Repeated numbers must also
    be substituted consistently, with one exception allowed, as two quantities can be equal by chance.

    Texts that are null or contain no words match nothing, and long texts are never truncated.
    Documents that share an id, including null, are treated as one, and duplicate items count once.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    tokenized_items, n_rows, _ = materialize_with_size(
        _tokenize_items(benchmark, rule.window).distinct()
    )
    steps = StepStore.for_rows(docs.sparkSession, n_rows, _ITEMS_PER_TASK)
    windows = steps.lookup(_select_distinctive_windows(tokenized_items))
    sizes = [row.size for row in windows.select("size").distinct().collect()]
    matches = _find_candidate_hits(
        docs, sizes, rule, _build_bloom_filter(windows)
    ).join(windows, "key")
    items = tokenized_items.drop("keys", "size").join(
        _compute_full_match_stats(windows), "wording"
    )
    passages = _gather(matches, rule.max_drift).join(steps.lookup(items), "wording")

    def to_binding(slot: Column) -> Column:
        original = F.col("originals")[slot["token"]]
        return F.struct(original.alias("original"), slot["found"].alias("found"))

    min_strength = F.least(F.lit(rule.min_tokens), rule.min_coverage * F.col("full"))
    bindings = F.array_distinct(F.transform("filled", to_binding))
    candidates = passages.filter(F.col("strength") >= min_strength).withColumn(
        "bindings", bindings
    )
    n_literals = F.size(
        F.filter("tokens", lambda token: F.col("originals")[token] == 0)
    )
    is_consistent = (
        (_count_excess_bindings("original", NAME, UNIT) == 0)
        & (_count_excess_bindings("found", NAME) == 0)
        & (_count_excess_bindings("original", NUMBER) <= 1)
    )
    # A templated match with no substitutions is already reported as a verbatim match.
    has_substitution = F.exists(
        "bindings", lambda binding: binding.original != binding.found
    )
    is_reparameterized = (
        has_substitution & is_consistent & (n_literals >= rule.min_literals)
    )
    return candidates.filter(~F.col("templated") | is_reparameterized).select(
        "doc_id",
        "item_id",
        "start",
        "end",
        (F.size("tokens") / F.col("n_tokens")).alias("coverage"),
        F.col("templated").alias("reparameterized"),
    )


def flag_documents(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's contamination flag, leaked item count and highest-coverage item.

    Coverage ties are broken by preferring verbatim matches, then the smallest item id.
    """
    best_match = F.min(
        F.struct(-F.col("coverage"), "reparameterized", "item_id", "coverage")
    )
    passages = leaked_passages(docs, benchmark, rule)
    leaks = StepStore.sized_for(passages).lookup(
        passages.groupBy(F.col("doc_id").alias("leaked_id")).agg(
            F.size(F.collect_set(F.struct("item_id"))).cast("bigint").alias("n_items"),
            best_match.alias("best"),
        )
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaked_id"))
    return (
        docs.select("doc_id")
        .join(leaks, join_condition, "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            "best.reparameterized",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of ``docs`` whose id has no leaked passage, with all columns unchanged."""
    passages = leaked_passages(docs, benchmark, rule).select("doc_id")
    leaked_ids = StepStore.sized_for(passages).lookup(passages.distinct())
    return docs.join(
        leaked_ids, docs["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def _tokenize_variants(words: TokenizedTexts) -> list[tuple[bool, Tokens]]:
    return [(False, tokenize_verbatim(words)), (True, tokenize_templated(words))]


def _keys(hashes: np.ndarray, size: int, templated: bool) -> np.ndarray:
    """Return the join key of each window. Verbatim and templated windows get different keys."""
    return hash_windows(hashes, size) + templated


def _tokenize_items(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return the window keys, slots and ``wording`` hash for both variants of each item."""

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            for templated, tokens in _tokenize_variants(
                TokenizedTexts(to_strings(batch["text"]))
            ):
                row_idx = np.flatnonzero(np.diff(tokens.bounds))
                starts = tokens.bounds[row_idx]
                ends = tokens.bounds[row_idx + 1]
                spans, sizes = list(map(slice, starts, ends)), np.minimum(
                    ends - starts, window_size
                )
                keys = (
                    _keys(tokens.hashes[span], n, templated)
                    for span, n in zip(spans, sizes)
                )
                yield {
                    "item_id": batch["item_id"].take(row_idx),
                    "templated": np.full(len(row_idx), templated),
                    "wording": (
                        hash_spans(tokens.hashes, starts, ends) + templated
                    ).view(np.int64),
                    "size": sizes,
                    "keys": [item_keys.view(np.int64) for item_keys in keys],
                    "originals": [tokens.slots[span].view(np.int64) for span in spans],
                }

    return map_batches(
        benchmark.select("item_id", "text"), tokenize_batches, _TOKENIZED_ITEMS_SCHEMA
    )


def _select_distinctive_windows(tokenized_items: DataFrame) -> DataFrame:
    """Return each wording's distinct windows with their ``positions`` and ``weight``.

    A wording's most widely shared windows are dropped as boilerplate as long as their cumulative
    weight is below both 1 (the weight of a unique window) and a tenth of the wording's total.
    """
    windows = (
        tokenized_items.dropDuplicates(["wording"])
        .select("wording", "size", F.posexplode("keys").alias("position", "key"))
        .groupBy("wording", "size", "key")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )
    weights = windows.groupBy("key").agg((1 / F.count("*")).alias("weight"))
    weight_sum = F.sum(F.col("weight") * F.size("positions"))
    by_wording = Window.partitionBy("wording")
    is_distinctive = weight_sum.over(by_wording.orderBy("weight")) >= F.least(
        F.lit(1), weight_sum.over(by_wording) / 10
    )
    weighted_windows = windows.join(weights, "key").withColumn(
        "telling", is_distinctive
    )
    return weighted_windows.filter("telling").drop("telling")


def _covered_positions(position: Column) -> Column:
    return F.sequence(position, position + F.col("size") - 1)


def _collect_array_union(values: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(values)))


def _compute_full_match_stats(windows: DataFrame) -> DataFrame:
    """Compute the covered token count and ``full`` strength of a complete match of each wording."""
    by_wording = windows.withColumn("position", F.explode("positions")).groupBy(
        "wording"
    )
    n_tokens = F.size(_collect_array_union(_covered_positions(F.col("position"))))
    return by_wording.agg(
        n_tokens.alias("n_tokens"), (n_tokens * F.avg("weight")).alias("full")
    )


def _find_candidate_hits(
    docs: DataFrame, sizes: Iterable[int], rule: OverlapRule, key_filter: KeyFilter
) -> DataFrame:
    """Return the document windows that pass ``key_filter``, each with its occurrence index."""

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = TokenizedTexts(to_strings(batch["text"]))
            layout = words.layout
            for (templated, tokens), size in product(_tokenize_variants(words), sizes):
                keys = _keys(tokens.hashes, size, templated)
                hit_idx = key_filter(keys)
                row_idx = tokens.bounds.searchsorted(hit_idx, "right") - 1
                is_valid = hit_idx + size <= tokens.bounds[row_idx + 1]
                if size < min(rule.min_quoted_tokens, rule.window):
                    is_valid &= np.diff(tokens.bounds)[row_idx] == size
                hit_idx = hit_idx[is_valid]
                row_idx = row_idx[is_valid]
                slots = (
                    tokens.slots[hit_idx[:, None] + np.arange(size)]
                    .view(np.int64)
                    .ravel()
                )
                first_word = tokens.first_words[hit_idx]
                last_word = tokens.first_words[hit_idx + size] - 1
                yield {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "key": keys[hit_idx].view(np.int64),
                    "position": hit_idx - tokens.bounds[row_idx],
                    "occurrence": count_prior_occurrences(
                        keys[hit_idx] + mix64(row_idx.astype(np.uint64))
                    ),
                    "start": layout.starts[first_word] - layout.origins[row_idx],
                    "end": layout.ends[last_word] - layout.origins[row_idx],
                    "slots": pa.ListArray.from_arrays(
                        range(0, slots.size + 1, size), slots
                    ),
                }

    return map_batches(docs.select("doc_id", "text"), extract_windows, _HITS_SCHEMA)


def _build_bloom_filter(windows: DataFrame) -> KeyFilter:
    """Build a Bloom filter over the benchmark's window keys, with a low false positive rate."""
    address_bits = int(np.clip(windows.count().bit_length(), *_BLOOM_ADDRESS_BITS))
    address_shift = 64 - address_bits
    bit_positions = [
        F.shiftright("key", shift).bitwiseAND(63).cast("int") for shift in _BLOOM_SHIFTS
    ]
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        for bit in bit_positions
    ]
    nonzero_blocks = (
        windows.groupBy(F.shiftrightunsigned("key", address_shift).alias("address"))
        .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("marks"))
        .toArrow()
    )
    bitset = np.zeros(1 << address_bits, np.uint64)
    bitset[nonzero_blocks["address"].to_numpy()] = (
        nonzero_blocks["marks"].to_numpy().view(np.uint64)
    )
    get_bitset = cache_per_worker(windows.sparkSession, lambda: bitset)

    def filter_keys(keys: np.ndarray) -> np.ndarray:
        blocks = get_bitset()[(keys >> address_shift).view(np.int64)]
        hit_idx = np.flatnonzero(blocks != 0)
        for shift in _BLOOM_SHIFTS:
            hit_idx = hit_idx[
                (blocks[hit_idx] >> (keys[hit_idx] >> shift & 63)) & 1 == 1
            ]
        return hit_idx

    return filter_keys


def _gather(matches: DataFrame, max_drift: int) -> DataFrame:
    """Merge matches on nearby alignment diagonals into passages, per document and wording.

    If a window repeats on both sides, its occurrences are paired in order to avoid a cross product.
    """
    pair_cols = ["doc_id", "wording"]
    item_position = F.col("positions")[F.col("occurrence") % F.size("positions")]
    slots = F.arrays_zip(
        _covered_positions(item_position).alias("token"), F.col("slots").alias("found")
    )
    aligned_matches = matches.select(
        *pair_cols,
        "start",
        "end",
        "weight",
        (F.col("position") - item_position).alias("diagonal"),
        _covered_positions(item_position).alias("tokens"),
        F.filter(slots, lambda slot: slot["found"] != 0).alias("filled"),
    )
    by_diagonal = Window.partitionBy(*pair_cols).orderBy("diagonal")
    is_new_passage = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > max_drift
    tokens = _collect_array_union(F.col("tokens"))
    return (
        aligned_matches.withColumn(
            "passage", F.count_if(is_new_passage).over(by_diagonal)
        )
        .groupBy(*pair_cols, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            tokens.alias("tokens"),
            (F.size(tokens) * F.avg("weight")).alias("strength"),
            _collect_array_union(F.col("filled")).alias("filled"),
        )
    )


def _count_excess_bindings(field: str, *kinds: int) -> Column:
    """Count the bindings of the given kinds, minus their number of distinct ``field`` values."""
    bindings = F.filter(
        "bindings", lambda binding: binding.original.bitwiseAND(KIND_MASK).isin(*kinds)
    )
    return F.size(bindings) - F.size(F.array_distinct(bindings[field]))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document that contains a benchmark item, verbatim or with substituted values."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return flag_documents(docs, benchmark)
