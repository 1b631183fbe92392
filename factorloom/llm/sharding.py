"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013): linked documents start in arbitrary shards and iteratively
move to the shard that holds most of their neighbours, subject to its quota. Unlinked documents
are assigned last and fill the remaining capacity. Every step is a join or an aggregation, so no
shard or group of neighbours ever has to fit into one task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore, draw
from factorloom.sources.scratch import self_cleaning, stored

_HASH_ORDER = ("draw", "tie_break")
_log = logging.getLogger(__name__)


def link_within_groups(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each ``doc_id`` to the smallest id with the same ``group_col``, ignoring null groups."""
    members = docs.select("doc_id", F.col(group_col).alias("group"))
    id_ranges = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last_id")
    )
    representatives = StepStore.sized_for(members).lookup(
        id_ranges.filter(F.col("other_id") < F.col("last_id"))
    )
    links = members.join(representatives, "group").filter(
        F.col("doc_id") != F.col("other_id")
    )
    return links.select("doc_id", "other_id")


@self_cleaning
def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    weight: str | None = None,
    slack: float = 0.05,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a consecutive, hash-ordered ``slot`` within it.

    ``links`` has ``doc_id`` and ``other_id``; direction, duplicates, self-loops and unknown ids are
    ignored. Shard row counts differ by at most one. If ``weight`` names an integer column, shard
    totals instead differ from their mean by at most the largest weight. Null weights and weights
    below 1 count as 1.

    Shards may exceed their capacity by the fraction ``slack`` during propagation. Each iteration
    reduces the edge cut, and propagation stops when no improving move fits within the quotas.

    Rows with a null or duplicate id are treated as unlinked. Existing ``shard`` and ``slot``
    columns are replaced. Other columns are preserved and shuffled, so drop large text columns first.
    Empty input produces no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_weight = F.greatest(F.col(weight), F.lit(1)) if weight else F.lit(1)
    nodes = stored(
        docs.drop("shard", "slot").select(
            F.struct("*").alias("row"),
            F.col("doc_id").alias("node"),
            row_weight.cast("bigint").alias("weight"),
            F.monotonically_increasing_id().alias("tie_break"),
        )
    )
    base_capacity, remainder = divmod(
        nodes.agg(F.sum("weight")).first()[0] or 0, shards
    )
    capacities = [base_capacity + (shard < remainder) for shard in range(shards)]
    quotas = [math.ceil(capacity * (1 + slack)) for capacity in capacities]

    graph = _LabelPropagation(nodes, links, shards)
    while graph.move(quotas):
        _log.info("documents have moved towards their neighbours")
    graph.trim(capacities)

    steps = StepStore.sized_for(nodes)
    nodes = steps.with_copies_apart(nodes, "node")
    assigned = _fill_remaining_capacity(
        _add_hash_order(nodes, "fill", steps),
        graph.placed,
        graph.room(capacities),
        steps,
    )
    # Rehash with a new salt: reusing the fill order would skew each shard into a few blocks.
    assigned = steps.store(_add_hash_order(assigned, "slot", steps))
    with_slots = steps.total_before(
        assigned, ["shard"], ["block"], _HASH_ORDER, F.lit(1), "slot"
    )
    return with_slots.select("row.*", "shard", "slot")


def _add_hash_order(nodes: DataFrame, salt: str, steps: StepStore) -> DataFrame:
    """Add a salted hash sort key and its block. Rows with the same id are hashed independently."""
    hashed = nodes.withColumn("draw", draw(F.lit(salt), "node", "copy"))
    return hashed.withColumn("block", steps.block_of(F.col("draw")))


class _LabelPropagation:
    """Holds the bidirectional edges and, in ``placed``, each linked document's weight and shard."""

    def __init__(self, nodes: DataFrame, links: DataFrame, shards: int) -> None:
        pairs = links.select("doc_id", "other_id").filter(
            F.col("doc_id") != F.col("other_id")
        )
        bidirectional = F.stack(F.lit(2), "doc_id", "other_id", "other_id", "doc_id")
        edges = stored(pairs.select(bidirectional.alias("node", "neighbour")))
        self._steps = StepStore.sized_for(edges)
        self._edges = self._steps.store(edges.distinct())
        linked_nodes = (
            nodes.join(
                self._steps.lookup(self._edges.select("node").distinct()), "node"
            )
            .groupBy("node")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("rows"))
            .filter(F.col("rows") == 1)
        )
        shard = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
        self.placed = self._steps.lookup(
            linked_nodes.select("node", "weight", shard.alias("shard"))
        )

    def room(self, limits: Sequence[int]) -> list[int]:
        """Return each shard's remaining capacity, which is negative if it exceeds its limit."""
        loads = dict(self.placed.groupBy("shard").sum("weight").coalesce(1).collect())
        return [limit - loads.get(shard, 0) for shard, limit in enumerate(limits)]

    def move(self, quotas: Sequence[int]) -> bool:
        """Apply non-conflicting moves within the quotas. Return False if no move is proposed."""
        remaining_capacity = _lookup_by_shard(self.room(quotas), "target")
        proposals = self._steps.lookup(self._wishes(remaining_capacity))
        if proposals.isEmpty():
            return False
        # Gains are additive unless a neighbour leaves a node's target shard or enters its current one.
        # On a conflict the lower-degree node moves first, so hubs stay and attract their neighbours.
        moves = proposals.select(
            "node", F.struct("shard", "target", "turn").alias("own")
        )
        node_move = F.col("own")
        neighbour_move = F.col("other")
        deferred = (
            self._edges.join(moves, "node")
            .join(moves.toDF("neighbour", "other"), "neighbour")
            .filter(neighbour_move["turn"] < node_move["turn"])
            .filter(
                (neighbour_move["shard"] == node_move["target"])
                | (neighbour_move["target"] == node_move["shard"])
            )
        )
        candidates = proposals.join(
            deferred.select("node").distinct(), "node", "left_anti"
        )
        accepted = self._steps.lookup(
            self._admit(candidates, "target", remaining_capacity).select(
                "node", "target"
            )
        )
        with_targets = self.placed.join(accepted, "node", "left")
        shard = F.coalesce("target", "shard").alias("shard")
        self.placed = self._steps.lookup(with_targets.select("node", "weight", shard))
        return True

    def trim(self, capacities: Sequence[int]) -> None:
        """Evict the documents with the fewest same-shard neighbours from over-capacity shards."""
        if min(self.room(capacities)) < 0:
            columns = self.placed.columns
            scored = (
                self._votes()
                .groupBy(*columns)
                .agg((_sum_current_shard_votes() + 1).alias("gain"))
            )
            retained = self._admit(
                scored, "shard", _lookup_by_shard(capacities, "shard")
            )
            self.placed = self._steps.lookup(retained.select(*columns))

    def _admit(
        self, candidates: DataFrame, shard_col: str, capacity: Column
    ) -> DataFrame:
        """Return the candidates that fit their shard, ranked by bucketed ``gain``, then by hash."""
        sort_keys = {
            "grade": -F.floor(4 * F.log2("gain")),
            "block": self._steps.block_of(draw("node")),
            "draw": draw("node"),
        }
        ranked = self._steps.store(candidates.withColumns(sort_keys))
        with_offsets = self._steps.total_before(
            ranked,
            [shard_col],
            ["grade", "block"],
            ["draw", "node"],
            F.col("weight"),
            "ahead",
        )
        return with_offsets.filter(F.col("ahead") + F.col("weight") <= capacity)

    def _votes(self) -> DataFrame:
        """Join each assigned document with its neighbour count per ``target`` shard."""
        neighbour_shards = self.placed.select(
            F.col("node").alias("neighbour"), F.col("shard").alias("target")
        )
        votes = (
            self._edges.join(neighbour_shards, "neighbour")
            .groupBy("node", "target")
            .count()
        )
        vote_counts = self._steps.lookup(votes.withColumnRenamed("count", "votes"))
        return self.placed.join(vote_counts, "node", "left")

    def _wishes(self, remaining_capacity: Column) -> DataFrame:
        """Propose moves that reduce the edge cut and whose target shard has enough capacity."""
        target_rank = F.struct("votes", F.xxhash64("node", "target"), "target")
        node_stats = (
            self._votes()
            .groupBy("node", "weight", "shard")
            .agg(
                F.max(F.when(remaining_capacity >= F.col("weight"), target_rank)).alias(
                    "best"
                ),
                _sum_current_shard_votes().alias("at_home"),
                F.sum("votes").alias("degree"),
            )
        )
        return node_stats.filter(F.col("best.votes") > F.col("at_home")).select(
            "node",
            "weight",
            "shard",
            "best.target",
            ((F.col("best.votes") - F.col("at_home")) / F.col("weight")).alias("gain"),
            F.struct("degree", F.xxhash64("node", "at_home"), "node").alias("turn"),
        )


def _lookup_by_shard(values: Sequence[int], shard_col: str) -> Column:
    return F.lit(list(values)).cast("array<bigint>")[F.col(shard_col)]


def _sum_current_shard_votes() -> Column:
    return F.sum(F.when(F.col("target") == F.col("shard"), F.col("votes")).otherwise(0))


def _fill_remaining_capacity(
    nodes: DataFrame,
    assignments: DataFrame,
    remaining_capacity: Sequence[int],
    steps: StepStore,
) -> DataFrame:
    """Fill each shard's remaining capacity with unassigned rows, by running weight in hash order."""
    joined = steps.store(
        nodes.join(assignments.select("node", "shard"), "node", "left")
    )
    unassigned = joined.filter(F.col("shard").isNull())
    with_offsets = steps.total_before(
        unassigned, [], ["block"], _HASH_ORDER, F.col("weight"), "ahead"
    )
    midpoint = F.col("ahead") + F.shiftright("weight", 1)
    shard = _bisect_right(
        midpoint, list(accumulate(remaining_capacity)), 0, len(remaining_capacity) - 1
    )
    newly_assigned = with_offsets.withColumn("shard", shard).select(*joined.columns)
    return joined.filter(F.col("shard").isNotNull()).unionByName(newly_assigned)


def _bisect_right(value: Column, bounds: Sequence[int], low: int, high: int) -> Column:
    """Build a binary search expression for the index of the first bound greater than ``value``."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    left = _bisect_right(value, bounds, low, middle)
    right = _bisect_right(value, bounds, middle + 1, high)
    return F.when(value < bounds[middle], left).otherwise(right)


@self_cleaning
def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Partition the documents into shards of equal row count, co-locating identical texts.

    Null is treated as the empty string. Texts are compared by a digest of their full content.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    doc_metadata = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("bigint") + 16).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("content"),
        )
    )
    links = link_within_groups(doc_metadata, "content")
    return assign_shards(doc_metadata.drop("content"), links, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
