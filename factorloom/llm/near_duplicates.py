"""Near-duplicate document clustering: Order MinHash finds candidates, banded alignment verifies them.

Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) labels each shingle with its
occurrence number, samples the smallest few, and hashes them in text order. Two sketches therefore
match only if content, repetition and order all match.

Exact duplicates are collapsed first. Texts with an equal sketch form a bucket, and buckets with the
same shortest text (the leader) form a *candidate group*, identified by the ``circle`` column. Every
pair within a group is resolved, but pairs are never materialized as rows: texts are shuffled into
tiles of bounded size, and each tile returns only the clusters to merge.

1. Compare each text within one of its groups. This resolves sets of near-identical texts of any size.
2. Compare all members of each group that still spans several clusters, splitting the group into
   blocks if it does not fit in one tile.
3. Prune the remaining oversized groups, which mostly hold texts that share boilerplate. Shingle
   counts show that most of these texts have no match, and the rest are split by their rarest words.
4. Compare across blocks in any group that still needs more than one block.

Steps 2 to 4 are exact, so group size affects the cost but never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.llm.edit_similarity import (
    ROUNDING_TOLERANCE,
    SHINGLE_SIZES,
    build_labelled_shingles,
    merge_clusters,
)
from factorloom.llm.frames import StepStore, connected_components
from factorloom.llm.tasks import (
    Columns,
    to_binary_array,
    sizes_to_bounds,
    map_batches,
    split_batches,
    iter_sorted_groups,
    to_strings,
)
from factorloom.llm.words import TokenizedTexts, mix64
from factorloom.operators.vectors import Batches, register_pickle_by_value
from factorloom.sources.scratch import materialize_with_size, self_cleaning

register_pickle_by_value(__name__)

WORD_DTYPE = np.dtype("<u4")
BLOCK_WORDS = 1 << 19

_MAX_RANK = (1 << 32) - 1
_TEXTS_PER_TASK = 20_000
_MEMBERSHIP_COLUMNS = ["circle", "node", "n_words"]


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts are near duplicates if their similarity (one minus the word-level edit distance divided
    by the longer length) is at least ``threshold``. They are compared if any of their ``sketches``
    match, each of which samples ``sampled`` shingles. With the defaults and randomly distributed
    edits, recall is 90% at the threshold and over 99% at a similarity of 0.86 or higher.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketches: int = 64
    sampled: int = 2

    def sketch(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the texts that have shingles, and a row of sketches for each of them."""
        shingles, sizes = build_labelled_shingles(words, bounds, self.shingle_words)
        has_shingles = sizes > 0
        sizes = sizes[has_shingles]
        text_indices = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        hashes32 = shingles.astype(np.uint32)

        # Sort only the ranks below a per-text cutoff, which almost always leaves enough to sample.
        cutoffs = np.minimum(4 * (self.sampled + 1) / sizes, 1) * _MAX_RANK
        cutoffs = np.repeat(cutoffs.astype(np.uint32), sizes)
        sample_offsets = np.minimum(np.arange(self.sampled), sizes[:, None] - 1)
        seeds = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        keys = np.tile(seeds, (len(sizes), 1))
        for key, multiplier in zip(keys.T, seeds.astype(np.uint32) | 1):
            ranks = hashes32 * multiplier
            candidates = np.flatnonzero(ranks <= cutoffs)
            counts = np.diff(candidates.searchsorted(sizes_to_bounds(sizes)))
            if (undersampled := counts <= sample_offsets[:, -1]).any():
                candidates = np.flatnonzero(
                    (ranks <= cutoffs) | np.repeat(undersampled, sizes)
                )
                counts = np.where(undersampled, sizes, counts)
            candidates = candidates[
                np.argsort(text_indices[candidates] << 32 | ranks[candidates])
            ]
            sample_indices = np.sort(
                candidates[sizes_to_bounds(counts)[:-1, None] + sample_offsets]
            )
            for shingle in shingles[sample_indices].T:
                key[:] = mix64(key ^ shingle)
        return has_shingles, keys


def find_duplicate_clusters(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Assign each ``doc_id`` to a cluster of exact and near duplicates.

    ``class_id`` is the smallest id in the cluster, and ``kept`` is true for the row with that id.

    Full texts of any length are compared word by word, ignoring case and punctuation. A text too
    short for a shingle matches only texts with the same words, and a text without words matches only
    identical texts; null is treated as empty. A repeated id produces one row, based on one of its
    texts chosen by hash. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows. ``block_words`` limits memory per task and does not affect the result.
    """
    return _cluster_documents(docs, method, block_words).select(
        "doc_id", "class_id", "kept"
    )


def drop_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row per cluster from ``find_duplicate_clusters``, with all columns unchanged.

    Each id identifies one document, so at most one row per id is kept even if the texts differ.
    All rows with a null id are kept.
    """
    clusters = _cluster_documents(docs, method, BLOCK_WORDS).filter(
        ~F.col("kept") | F.col("repeated")
    )
    excluded_ids = StepStore.sized_for(clusters).lookup(clusters.select("doc_id"))
    retained_docs = docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    repeated_ids = clusters.filter(F.col("kept")).select("doc_id")
    if repeated_ids.isEmpty():
        return retained_docs
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _version())
    rows_by_id = rows.join(repeated_ids, "doc_id").groupBy("doc_id")
    return retained_docs.union(
        rows_by_id.agg(F.min_by("row", "version").alias("row")).select("row.*")
    )


def _version() -> Column:
    return F.xxhash64("text").alias("version")


@self_cleaning
def _cluster_documents(
    docs: DataFrame, method: OrderMinHash, block_words: int
) -> DataFrame:
    texts = docs.select("doc_id", "text", _version()).filter(
        F.col("doc_id").isNotNull()
    )
    indexed_sketches = _compute_sketches(texts, method).withColumn(
        "row", F.monotonically_increasing_id()
    )
    sketches, row_count, _ = materialize_with_size(indexed_sketches)
    steps = StepStore.for_rows(docs.sparkSession, row_count, _TEXTS_PER_TASK)
    doc_nodes = _group_exact_duplicates(sketches, steps)
    memberships = _assign_candidate_groups(
        doc_nodes.filter(F.col("node") == F.col("doc_id")), steps
    )
    first_memberships = steps.store(
        memberships.groupBy("node", "n_words").agg(F.min("circle").alias("circle"))
    )
    candidate_ids = steps.lookup(
        first_memberships.select(F.col("node").alias("doc_id"))
    )
    words = steps.store(
        _build_word_arrays(texts.join(candidate_ids, "doc_id", "left_semi"))
    )

    clusters = _DuplicateClusters(words, method.threshold, block_words, steps)
    clusters.merge_within_blocks(first_memberships)
    # A group usually shares most of its texts with its leader's first group, and the same holds for
    # that group in turn, so apply the mapping twice.
    leader_groups = first_memberships.select(_own_group_key(), "circle")
    oversized_groups = clusters.merge_within_blocks(
        clusters.undecided(memberships, leader_groups, leader_groups)
    )
    if not oversized_groups.isEmpty():
        candidates = clusters.without_loners(clusters.undecided(oversized_groups))
        clusters.merge_across_blocks(clusters.split_by_rare_words(candidates))
    return clusters.with_roots(doc_nodes).select(
        "doc_id",
        F.col("root").alias("class_id"),
        (F.col("doc_id") == F.col("root")).alias("kept"),
        "repeated",
    )


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute each row's sketches (``keys``), content digest and word count."""

    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = TokenizedTexts(to_strings(batch["text"]))
            has_shingles, keys = method.sketch(
                words.hashes.astype(WORD_DTYPE), words.bounds
            )
            contents = (
                words.of(i).tobytes() or text for i, text in enumerate(words.texts)
            )
            offsets = sizes_to_bounds(has_shingles * method.sketches)
            yield {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "digest": list(map(xxhash.xxh3_128_digest, contents)),
                "keys": pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64)),
                "n_words": np.diff(words.bounds),
            }

    schema = "doc_id bigint, version bigint, digest binary, keys array<bigint>, n_words bigint"
    return map_batches(texts, sketch_batches, schema)


def _group_exact_duplicates(sketches: DataFrame, steps: StepStore) -> DataFrame:
    """Return one row per id, with ``node`` set to the smallest id that has the same words."""
    id_stats = sketches.groupBy("doc_id").agg(
        F.min_by("row", "version").alias("chosen"), F.count("*").alias("rows")
    )
    repeated_ids = steps.lookup(id_stats.filter(F.col("rows") > 1))
    deduplicated = sketches.join(repeated_ids, "doc_id", "left").filter(
        F.col("chosen").isNull() | (F.col("row") == F.col("chosen"))
    )
    digest_groups = deduplicated.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("ids")
    )
    return deduplicated.join(
        steps.lookup(digest_groups.filter(F.col("ids") > 1)), "digest", "left"
    ).select(
        "doc_id",
        F.coalesce("node", "doc_id").alias("node"),
        F.col("chosen").isNotNull().alias("repeated"),
        "keys",
        "n_words",
    )


def _build_word_arrays(texts: DataFrame) -> DataFrame:
    """Build an array of word hashes for each document to be aligned."""

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = TokenizedTexts(to_strings(batch["text"]))
            arrays = to_binary_array(words.hashes.astype(WORD_DTYPE), words.bounds)
            yield {
                "node": batch["doc_id"],
                "version": batch["version"],
                "words": arrays,
            }

    arrays = map_batches(
        texts, tokenize_batches, "node bigint, version bigint, words binary"
    )
    return arrays.groupBy("node").agg(F.min_by("words", "version").alias("words"))


def _own_group_key() -> Column:
    """Return the key of the candidate group a text would lead. Shorter texts have smaller keys."""
    return F.shiftleft("n_words", 32) + F.shiftrightunsigned(F.xxhash64("node"), 32)


def _assign_candidate_groups(distinct_texts: DataFrame, steps: StepStore) -> DataFrame:
    """Return the group memberships of every text that shares a sketch with another text."""
    sketch_keys = distinct_texts.select(
        "node", "n_words", F.explode("keys").alias("key")
    )
    buckets = sketch_keys.groupBy("key").agg(
        F.min(_own_group_key()).alias("circle"), F.count("*").alias("size")
    )
    shared_buckets = steps.lookup(buckets.filter(F.col("size") > 1).drop("size"))
    return steps.store(
        sketch_keys.join(shared_buckets, "key").select(*_MEMBERSHIP_COLUMNS).distinct()
    )


class _DuplicateClusters:
    """Current cluster assignments and the steps that merge them, given group memberships."""

    def __init__(
        self, words: DataFrame, threshold: float, block_words: int, steps: StepStore
    ) -> None:
        self._words, self._threshold = words, threshold
        self._block_words = block_words
        self._steps = steps
        self._roots = words.select("node", F.col("node").alias("root")).limit(0)

    def with_roots(self, df: DataFrame) -> DataFrame:
        """Add ``root``, the smallest node in the cluster that contains ``node``."""
        return df.join(self._roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )

    def undecided(
        self, memberships: DataFrame, *group_mappings: DataFrame
    ) -> DataFrame:
        """Return the memberships of the groups that span more than one cluster.

        ``group_mappings`` are applied in order. Each maps every group to the one it is merged into.
        """
        spans_clusters = (F.min("root") < F.max("root")).alias("mixed")
        groups = (
            self.with_roots(memberships)
            .groupBy("circle")
            .agg(spans_clusters)
            .filter("mixed")
        )
        target_keys = groups.select("circle", F.col("circle").alias("name"))
        for mapping in group_mappings:
            mapped = target_keys.join(mapping.toDF("name", "wider"), "name")
            target_keys = mapped.select("circle", F.col("wider").alias("name"))
        regrouped = memberships.join(self._steps.lookup(target_keys), "circle").select(
            "name", "node", "n_words"
        )
        return self._steps.store(regrouped.toDF(*_MEMBERSHIP_COLUMNS).distinct())

    def merge_within_blocks(self, memberships: DataFrame) -> DataFrame:
        """Hash-partition each group into blocks and merge matching clusters within each block.

        The leader is replicated to every block. Returns the memberships of multi-block groups.
        """
        block_counts = memberships.groupBy("circle").agg(
            self._blocks_for(F.sum("n_words")).alias("blocks")
        )
        with_counts = memberships.join(self._steps.lookup(block_counts), "circle")
        n_blocks = F.col("blocks")
        is_leader = F.col("circle") == _own_group_key()
        block_ids = F.when(is_leader, _all_block_ids(n_blocks)).otherwise(
            F.array(_hash_to_block(n_blocks))
        )
        self._merge(
            with_counts,
            F.transform(block_ids, lambda block: F.xxhash64("circle", block)),
        )
        return with_counts.filter(n_blocks > 1).select(*_MEMBERSHIP_COLUMNS)

    def without_loners(self, memberships: DataFrame) -> DataFrame:
        """Drop texts with too many shingles unique to their cluster to match another in the group."""
        shingles = self._runs(memberships, SHINGLE_SIZES)
        shingle_stats = shingles.groupBy("circle", "size", "run").agg(
            (F.min("root") == F.max("root")).alias("private"),
            F.array_distinct(F.array(F.min("node"), F.max("node"))).alias("nodes"),
        )
        # Counting a shingle only for its min and max node undercounts, but avoids a join on shingles.
        min_edits = (
            shingle_stats.filter(F.col("private"))
            .groupBy("circle", "size", "nodes")
            .count()
            .withColumn("node", F.explode("nodes"))
            .groupBy("circle", "node")
            .agg(
                F.greatest(*map(_min_edits_for_shingles, SHINGLE_SIZES)).alias("edits")
            )
        )
        too_many_edits = (
            F.col("edits")
            > (1 - self._threshold) * F.col("n_words") + ROUNDING_TOLERANCE
        )
        with_edits = memberships.join(
            self._steps.lookup(min_edits), ["circle", "node"], "left"
        )
        return self._steps.store(
            with_edits.filter(F.isnull("edits") | ~too_many_edits).select(
                *_MEMBERSHIP_COLUMNS
            )
        )

    def split_by_rare_words(self, memberships: DataFrame) -> DataFrame:
        """Split a group into one subgroup per rare word when that reduces shuffle volume.

        This is prefix filtering: similar texts share most of their words, so the rarest shared word
        must be among the few rarest of each text, and all other words can be skipped.
        """
        layouts = self._steps.store(self._layouts(memberships))
        n_rare = (1 - self._threshold) * F.col("mean_words")
        costly_groups = layouts.filter(F.col("stray_blocks") > n_rare).select(
            "circle", "traffic"
        )
        if costly_groups.isEmpty():
            return memberships
        words = self._runs(
            memberships.join(self._steps.lookup(costly_groups), "circle", "left_semi"),
            [1],
        )
        word_stats = words.groupBy("circle", "run").agg(
            F.count("*").alias("n"), (F.min("root") < F.max("root")).alias("contested")
        )
        frequency_window = Window.partitionBy("circle", "node").orderBy(
            F.desc("n"), "run"
        )
        rank = F.row_number().over(frequency_window)
        subgroups = self._steps.store(
            words.join(
                self._steps.lookup(word_stats.filter("contested")), ["circle", "run"]
            )
            .withColumn(
                "rare", rank >= self._threshold * F.col("n_words") - ROUNDING_TOLERANCE
            )
            .filter("rare")
            .select(F.xxhash64("circle", "run"), "node", "n_words", "circle")
            .toDF(*_MEMBERSHIP_COLUMNS, "whole")
        )
        split_costs = (
            self._layouts(subgroups, "whole")
            .groupBy("whole")
            .agg(F.sum("traffic").alias("split"))
        )
        costs = split_costs.join(
            costly_groups.toDF("whole", "traffic"), "whole", "right"
        ).fillna(0)
        groups_to_split = self._steps.lookup(
            costs.filter(F.col("split") < F.col("traffic")).select("whole")
        )
        unsplit = memberships.join(
            groups_to_split.toDF("circle"), "circle", "left_anti"
        )
        return unsplit.unionByName(
            subgroups.join(groups_to_split, "whole", "left_semi").drop("whole")
        )

    def merge_across_blocks(self, memberships: DataFrame) -> None:
        """Compare each block outside a group's largest cluster with all others and merge matches."""
        n_other_blocks = F.col("stray_blocks")
        n_main_blocks = F.col("main_blocks")
        in_main = F.col("root") == F.col("main")
        own_block = F.when(
            in_main, n_other_blocks + _hash_to_block(n_main_blocks)
        ).otherwise(_hash_to_block(n_other_blocks))
        paired_blocks = F.array_remove(
            _all_block_ids(
                F.when(in_main, n_other_blocks).otherwise(
                    n_other_blocks + n_main_blocks
                )
            ),
            own_block,
        )

        def get_tile_id(block: Column) -> Column:
            return F.xxhash64(
                "circle", F.least(own_block, block), F.greatest(own_block, block)
            )

        with_layouts = self.with_roots(memberships).join(
            self._steps.lookup(self._layouts(memberships)), "circle"
        )
        self._merge(with_layouts, F.transform(paired_blocks, get_tile_id))

    def _layouts(self, memberships: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute block counts and shuffle volume, in words, for each group with several clusters."""
        cluster_sizes = (
            self.with_roots(memberships)
            .groupBy(*extra_keys, "circle", "root")
            .agg(F.sum("n_words").alias("n"), F.count("*").alias("texts"))
        )
        n_other_blocks = self._blocks_for(F.sum("n") - F.max("n"))
        layouts = cluster_sizes.groupBy(*extra_keys, "circle").agg(
            F.max_by("root", "n").alias("main"),
            self._blocks_for(F.max("n")).alias("main_blocks"),
            n_other_blocks.alias("stray_blocks"),
            (F.sum("n") / F.sum("texts")).alias("mean_words"),
            (F.sum("n").cast("double") * n_other_blocks).alias("traffic"),
        )
        return layouts.filter(F.col("stray_blocks") > 0)

    def _runs(self, memberships: DataFrame, sizes: Sequence[int]) -> DataFrame:
        return _runs(
            self._words.join(self._steps.lookup(self.with_roots(memberships)), "node"),
            sizes,
        )

    def _blocks_for(self, words: Column) -> Column:
        return F.ceil(words / self._block_words)

    def _merge(self, memberships: DataFrame, tile_ids: Column) -> None:
        """Replicate each text to its ``tile_ids`` and merge the clusters that match in any tile."""
        assignments = self.with_roots(
            memberships.select("node", "n_words", F.explode(tile_ids).alias("tile"))
        )
        tiled = (
            self._words.join(self._steps.lookup(assignments), "node")
            .repartition(self._steps.tasks, "tile")
            .sortWithinPartitions("tile", _own_group_key())
        )
        edges, edge_count, _ = materialize_with_size(
            _tile_links(tiled, self._threshold).coalesce(self._steps.tasks)
        )
        if edge_count:
            self._roots = self._steps.lookup(
                connected_components(edges.union(self._roots))
            )


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "circle", n_blocks), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _min_edits_for_shingles(size: int) -> Column:
    return F.sum(F.when(F.col("size") == size, F.col("count"))) / size


def _unpack_word_arrays(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, WORD_DTYPE) for packed in words.to_pylist()]


def _runs(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return one row per group membership and labelled shingle, for each shingle size."""

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = np.concatenate(_unpack_word_arrays(batch["text"]))
            for size in sizes:
                shingles, counts = build_labelled_shingles(
                    words, sizes_to_bounds(batch["n_words"].to_numpy()), size
                )
                memberships = {
                    name: np.repeat(batch[name], counts)
                    for name in (*_MEMBERSHIP_COLUMNS, "root")
                }
                yield {
                    **memberships,
                    "size": np.full(len(shingles), size),
                    "run": shingles.view(np.int64),
                }

    schema = (
        "circle bigint, node bigint, n_words bigint, root bigint, size int, run bigint"
    )
    return map_batches(
        texts.withColumnRenamed("words", "text"), explode_shingles, schema
    )


def _tile_links(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return one edge per cluster merged in a tile, from its old root to its new, smaller root."""

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for tile in iter_sorted_groups(batches, "tile"):
            old_roots = tile["root"].to_numpy()
            new_roots = merge_clusters(
                _unpack_word_arrays(tile["words"]), old_roots, threshold
            )
            if edges := dict(
                zip(
                    old_roots[old_roots != new_roots], new_roots[old_roots != new_roots]
                )
            ):
                yield {"node": list(edges), "other": list(edges.values())}

    return map_batches(tiled, find_edges, "node bigint, other bigint")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return find_duplicate_clusters(spark.read.parquet(f"{folder}/documents.parquet"))
