"""URL filtering with explicit rules, falling back to gradient-boosted trees on URL features.

The trees are trained on an earlier crawl to predict which URLs lead to low-quality pages, so the
next crawl can skip them. Each tree level takes one aggregation: the logistic loss gradients, summed
per node, feature and bin. Only those sums are collected to the driver, and a fitted model is a sum
of nested conditionals. Labels, features, training and scoring are all column expressions.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.frames import StepStore, draw
from factorloom.sources.scratch import materialize_with_size

# Gradients are summed as fixed-point integers so that the model does not depend on row order.
_UNIT = 1 << 24

# One (upper edge, gradient sum, Hessian sum) tuple per bin, in ascending order.
Histogram = list[tuple[float, float, float]]

ALLOW, BLOCK = "allow", "block"

# Matches boilerplate elements, then comments and all other tags.
_MARKUP_PATTERN = r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Capture a host's last label (TLD) and last two labels (domain), excluding the port.
_SUFFIX_PATTERNS = {
    "tld": r"\.([^.:]++)(?::\d*)?\z",
    "domain": r"(?:^|\.)([^.]++\.[^.:]++)(?::\d*)?\z",
}
# Skip statistics for rarer suffixes, which would overfit to their few labels.
_MIN_SUFFIX_URLS = 20
_NUM_FOLDS = 5


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters that control ensemble size and regularization."""

    trees: int = 12
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 0.1
    max_step: float = 3.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Rows at or below node ``n``'s threshold go to ``2n``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf(self, of_values: bool = True, node: int = 1) -> Column:
        """Return each row's leaf value, or the leaf's node id if ``of_values`` is false."""
        if node not in self.splits:
            return F.lit(self.values[node] if of_values else node)
        feature, threshold = self.splits[node]
        left, right = (
            self.leaf(of_values, child) for child in (2 * node, 2 * node + 1)
        )
        return F.when(F.col(feature) <= threshold, left).otherwise(right)


@dataclass
class BoostedTrees:
    """A tree ensemble that predicts log odds as ``bias`` plus the sum of its trees' outputs."""

    bias: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability, reading the feature columns by name."""
        return 1 / (
            1 + F.exp(-sum((tree.leaf() for tree in self.trees), F.lit(self.bias)))
        )


def fit_trees(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    settings: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit gradient-boosted trees on numeric features and a boolean label, all non-null.

    Returns a constant model if the training data is empty or contains only one class.
    """
    quantile_levels = [i / settings.bins for i in range(settings.bins)]
    quantiles = [F.percentile(name, quantile_levels) for name in feature_cols]
    n_rows, n_positive, *bin_edges = train_df.agg(
        F.count("*"), F.count_if(label_col), *quantiles
    ).first()
    model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)), [])
    if n_positive in (0, n_rows):
        return model

    upper_edges = [
        _bin_upper_edge(name, sorted(set(edges)))
        for name, edges in zip(feature_cols, bin_edges)
    ]
    binned_df = train_df.groupBy(*upper_edges, F.col(label_col).cast("int")).count()
    bin_counts_df = StepStore.sized_for(train_df).store(binned_df)
    margin, p = F.lit(model.bias), F.col("p")
    for _ in range(settings.trees):
        gradients_df = bin_counts_df.withColumn("p", 1 / (1 + F.exp(-margin))).select(
            *feature_cols,
            (F.col("count") * ((F.col(label_col) - p) * _UNIT).cast("bigint")).alias(
                "gradient"
            ),
            (F.col("count") * (p * (1 - p) * _UNIT).cast("bigint")).alias("curvature"),
        )
        tree = _grow_tree(gradients_df, feature_cols, settings)
        if not tree.splits:
            break
        model.trees.append(tree)
        margin += tree.leaf()
    return model


def _bin_upper_edge(name: str, edges: Sequence[float]) -> Column:
    value = F.col(name)
    return F.coalesce(
        *(F.when(value <= edge, edge) for edge in edges), F.lit(math.inf)
    ).alias(name)


def _grow_tree(
    gradients_df: DataFrame, feature_cols: Sequence[str], settings: BoostingParams
) -> Tree:
    tree, frontier = Tree(), [1]
    for _ in range(settings.depth):
        sums_df = (
            gradients_df.withColumn("node", tree.leaf(of_values=False))
            .filter(F.col("node").isin(frontier))
            .select(
                "node", F.posexplode(F.array(*feature_cols)), "gradient", "curvature"
            )
            .groupBy("node", "pos", "col")
            .agg(F.sum("gradient") / _UNIT, F.sum("curvature") / _UNIT)
        )
        histograms: dict[int, dict[str, Histogram]] = defaultdict(
            lambda: defaultdict(list)
        )
        # Safe to collect: one row per node, feature and bin, regardless of training set size.
        for node, feature_index, *bin_stats in sorted(sums_df.coalesce(1).collect()):
            histograms[node][feature_cols[feature_index]].append(tuple(bin_stats))
        split_nodes = [
            node
            for node in histograms
            if _try_split_node(tree, node, histograms[node], settings)
        ]
        frontier = [child for node in split_nodes for child in (2 * node, 2 * node + 1)]
        if not frontier:
            break
    return tree


def _try_split_node(
    tree: Tree, node: int, histograms: Mapping[str, Histogram], settings: BoostingParams
) -> bool:
    """Apply a leaf's best split if its gain exceeds ``min_gain``. Return whether it was split."""
    best_gain = settings.min_gain
    for feature, histogram in histograms.items():
        _, gradient, hessian = map(sum, zip(*histogram))
        left_gradient = left_hessian = 0.0
        for edge, bin_gradient, bin_hessian in histogram[:-1]:
            left_gradient += bin_gradient
            left_hessian += bin_hessian
            child_stats = (
                (left_gradient, left_hessian + settings.l2),
                (gradient - left_gradient, hessian - left_hessian + settings.l2),
            )
            gain = sum(g * g / h for g, h in child_stats) - gradient**2 / (
                hessian + settings.l2
            )
            if gain > best_gain:
                best_gain, tree.splits[node] = gain, (feature, edge)
                for child, (g, h) in enumerate(child_stats, 2 * node):
                    step = max(-settings.max_step, min(g / h, settings.max_step))
                    tree.values[child] = settings.learning_rate * step
    return node in tree.splits


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.org/news/``."""
        return self.host + self.path


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: str | Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def label_by_content(
    pages_df: DataFrame,
    min_words: int = 50,
    min_distinct_ratio: float = 0.2,
    max_symbol_ratio: float = 0.1,
) -> DataFrame:
    """Label each ``url`` as ``blocked`` if its ``html`` is too short, repetitive or symbol-heavy.

    A page needs at least ``min_words``, a distinct-word ratio of at least ``min_distinct_ratio``,
    and a symbol-to-word ratio of at most ``max_symbol_ratio``. Null html gives a null label.
    """
    text = F.regexp_replace(
        F.regexp_replace("html", _MARKUP_PATTERN, " "), r"&#?\w++;", " "
    )
    text_df = pages_df.select("url", F.lower(text).alias("text"))
    words_df = text_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"\p{L}++"), 0)
    )
    n_words = F.array_size("words")
    n_distinct = F.array_size(F.array_distinct("words"))
    n_symbols = F.regexp_count("text", F.lit(r"[#$%&*|^~=_]"))
    is_low_quality = (
        (n_words < min_words)
        | (n_distinct < min_distinct_ratio * n_words)
        | (n_symbols > max_symbol_ratio * n_words)
    )
    return words_df.select("url", is_low_quality.alias("blocked"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Build numeric lexical features for a non-null URL."""

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([A-Za-z0-9]++)\z", 1)),
    }


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - frequency * F.log2(frequency)

    chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.round(F.aggregate(chars, F.lit(0.0), add_entropy_term), 9)


def _parse_urls(df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host = extract_host(url).alias("host")
    path = extract_path(url).alias("path")
    parsed_df = df.select(*passthrough_cols, url.alias("url"), host, path)
    suffixes = {
        name: F.regexp_extract("host", pattern, 1)
        for name, pattern in _SUFFIX_PATTERNS.items()
    }
    return parsed_df.withColumns(
        suffixes | {"fold": F.pmod(F.hash("host"), F.lit(_NUM_FOLDS))}
    )


def _out_of_fold_suffix_stats(labeled_df: DataFrame, suffix: str) -> DataFrame:
    """Compute the out-of-fold URL count and block rate per suffix and host fold."""
    counts_df = labeled_df.groupBy(suffix, F.col("fold").alias("own")).agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("blocked")
    )
    other_folds = F.explode(
        F.array_remove(F.lit(list(range(_NUM_FOLDS))), F.col("own"))
    )
    n_urls = F.sum("urls")
    return (
        counts_df.withColumn("fold", other_folds)
        .groupBy(suffix, "fold")
        .agg(
            n_urls.alias(f"{suffix}_urls"),
            (F.sum("blocked") / n_urls).alias(f"{suffix}_blocked"),
        )
        .filter(F.col(f"{suffix}_urls") >= _MIN_SUFFIX_URLS)
    )


def _with_features(
    parsed_df: DataFrame, suffix_stats: dict[str, DataFrame]
) -> tuple[DataFrame, list[str]]:
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    for name, stats_df in suffix_stats.items():
        parsed_df = parsed_df.join(stats_df, [name, "fold"], "left")
        features |= {
            column: F.coalesce(column, F.lit(-1)) for column in stats_df.columns[2:]
        }
    return parsed_df.withColumns(features), list(features)


@dataclass(frozen=True)
class UrlFilter:
    """A URL classifier made of boosted trees and per-suffix URL counts and block rates."""

    trees: BoostedTrees
    suffixes: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        sample_size: int = 200_000,
        settings: BoostingParams = BoostingParams(),
    ) -> UrlFilter:
        """Fit on ``url`` and ``blocked``, ignoring nulls. Conflicting labels resolve to blocked.

        Suffix statistics use all labels but are computed out of fold, so a host's own labels never
        leak into its features. The trees train on at most ``sample_size`` URLs, sampled by hash.
        With no blocked examples, the model allows every URL.
        """
        deduplicated_df = labeled_df.groupBy("url").agg(
            F.max("blocked").alias("blocked")
        )
        parsed_df, n_urls, _ = materialize_with_size(
            _parse_urls(deduplicated_df.dropna(), "blocked")
        )
        steps = StepStore.for_rows(labeled_df.sparkSession, n_urls)
        suffix_stats = {
            name: steps.lookup(_out_of_fold_suffix_stats(parsed_df, name))
            for name in _SUFFIX_PATTERNS
        }
        sample_df = (
            parsed_df.filter(draw("url") * n_urls < sample_size)
            .orderBy(draw("url"), "blocked")
            .limit(sample_size)
            .repartition("url")
        )
        train_df, feature_cols = _with_features(sample_df, suffix_stats)
        train_df = steps.store(train_df.select(*feature_cols, "blocked"))
        return cls(fit_trees(train_df, feature_cols, "blocked", settings), suffix_stats)

    def judge(
        self, pages_df: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

        The longest matching rule applies, with block rules winning ties. If no rule matches, URLs
        scoring above ``threshold`` are blocked. Null URLs are treated as empty, rows are classified
        independently, and existing columns with the output names are overwritten.
        """
        output_cols = ["host", "path", "rule", "verdict", "block_score"]
        parsed_df = _parse_urls(pages_df.drop(*output_cols), F.struct("*").alias("row"))
        scored_df = _with_features(parsed_df, self.suffixes)[0].withColumns(
            {"block_score": self.trees.probability(), "decisive": _match_rule(rules)}
        )
        model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        return scored_df.withColumns(
            {
                "rule": F.col("decisive.name"),
                "verdict": F.coalesce("decisive.verdict", model_verdict),
            }
        ).select("row.*", *output_cols)

    def evaluate(self, labeled_df: DataFrame, threshold: float = 0.5) -> Row:
        """Return the model's ``precision`` and ``recall``, and the labels' ``base_rate``."""
        predictions_df = self.judge(
            labeled_df.select("url", "blocked").dropna(), threshold=threshold
        )
        actual = F.col("blocked")
        predicted = F.col("verdict") == BLOCK
        return predictions_df.agg(
            F.try_divide(F.count_if(actual & predicted), F.count_if(predicted)).alias(
                "precision"
            ),
            F.try_divide(F.count_if(actual & predicted), F.count_if(actual)).alias(
                "recall"
            ),
            F.avg(actual.cast("int")).alias("base_rate"),
        ).first()


def _match_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    cases = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a URL model trained on content quality."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    model = UrlFilter.fit(label_by_content(pages_df))
    return model.judge(pages_df.select("page_id", "url"), URL_RULES).drop("url")
