"""Test URL parsing, rules, features and gradient-boosted trees. All URLs are synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    URL_RULES,
    BoostingParams,
    Rule,
    UrlFilter,
    fit_trees,
    extract_host,
    label_by_content,
    lexical_features,
    extract_path,
    url_verdicts,
)
from tests.llm.corpus import (
    frame,
    make_text,
    get_sample_dir,
    with_conflicting_columns,
    words,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "url string, html string"
CASES = {
    "https://Www.EXAMPLE.net/en/1?a#b": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://a.example.com/de/x": ("a.example.com", "/de/x", "example.com/de/", BLOCK),
    "ftp://org/fr/?to=http://x.net/": ("org", "/fr/", "org/fr/", ALLOW),
    "http://example.net?q=/": ("example.net", "", None, ALLOW),
    "http://Éx.net:80/\n": ("Éx.net:80", "/\n", None, ALLOW),
    "http://planet/" + "é" * 50_000: ("planet", "/" + "é" * 50_000, None, ALLOW),
    "example.net/x": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlFilter.fit(
        frame(spark, [(None, True), ("http://a.b/", None)], LABELLED_URLS_SCHEMA)
    )


def test_rules_on_edge_case_urls(spark, untrained):
    pages = frame(spark, [(url,) for url in [*CASES] * 2], "url string")
    classified = untrained.judge(
        with_conflicting_columns(pages, "Host", "entropy", "row"), URL_RULES
    )
    rows = classified.collect()
    assert len(rows) == 2 * len(CASES) and {row.entropy for row in rows} == {"extra"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert untrained.judge(pages.limit(0)).collect() == []


def test_block_rule_takes_precedence_on_tie(spark, untrained):
    pages = frame(spark, [("http://a.org/",)], "url string")
    assert (
        untrained.judge(pages, [Rule(ALLOW, "org"), Rule(BLOCK, "org")]).first().verdict
        == BLOCK
    )


def test_lexical_features(spark):
    url = F.lit("http://a-1.bb/x/%20y.html?p=1&q=2#f")
    features = lexical_features(url, extract_host(url), extract_path(url))
    row = spark.range(1).withColumns(features).first()
    assert (row.url_length, row.host_depth, row.path_depth, row.host_hyphens) == (
        35,
        2,
        2,
        1,
    )
    assert (row.parameters, row.query_length, row.escapes, row.extension_length) == (
        2,
        7,
        1,
        4,
    )
    assert row.digit_ratio == 5 / 35
    assert row.host_entropy == pytest.approx(math.log2(6) - 1 / 3)


def test_single_stump_takes_newton_step(spark):
    train_df = frame(spark, [(x, x > 4) for x in range(1, 9)], "x int, y boolean")
    (stump,) = fit_trees(
        train_df, ["x"], "y", BoostingParams(trees=1, depth=1, learning_rate=1)
    ).trees
    # Each leaf has a gradient of 4 * 0.5 and a Hessian of 4 * 0.25, plus 1 for L2 regularization.
    assert stump.values == {2: -1, 3: 1} and 4 <= stump.splits[1][1] < 5


def reference_boosting(x, y, params):
    """Return probabilities from exact greedy boosting, without binning or integer sums."""
    margin = np.full(len(y), math.log((y.sum() + 1) / (len(y) - y.sum() + 1)))

    def grow_tree(mask, depth, gradient, hessian):
        def score_node(node_mask):
            return gradient[node_mask].sum() ** 2 / (
                hessian[node_mask].sum() + params.l2
            )

        splits = [
            mask & (feature <= value)
            for feature in x.T
            for value in np.unique(feature[mask])[:-1]
        ]
        gains = [
            score_node(left) + score_node(mask & ~left) - score_node(mask)
            for left in splits
        ]
        if not depth or max(gains, default=0) <= params.min_gain:
            return mask * gradient[mask].sum() / (hessian[mask].sum() + params.l2)
        left = splits[np.argmax(gains)]
        return sum(
            grow_tree(child, depth - 1, gradient, hessian)
            for child in (left, mask & ~left)
        )

    for _ in range(params.trees):
        p = 1 / (1 + np.exp(-margin))
        leaf_values = grow_tree(np.ones(len(y), bool), params.depth, y - p, p * (1 - p))
        margin += params.learning_rate * leaf_values
    return 1 / (1 + np.exp(-margin))


def test_predictions_match_reference_boosting(spark):
    rng = np.random.default_rng(0)
    params = BoostingParams(trees=4, depth=2)
    x = rng.integers(0, 6, (300, 3))
    y = x[:, 0] * x[:, 1] + rng.normal(0, 4, 300) > 2 * x[:, 2]
    train_df = frame(
        spark, zip(*x.T.tolist(), y.tolist()), "a int, b int, c int, y boolean"
    )
    actual = train_df.select(
        fit_trees(train_df, ["a", "b", "c"], "y", params).probability()
    ).collect()
    assert [row[0] for row in actual] == pytest.approx(
        reference_boosting(x, y, params), abs=1e-5
    )


def make_html_page(text):
    return f"<head><title>{make_text(0, 60)}</title></head><script>'</p>'</script><p>{text}&nbsp;</p>"


def test_labels_are_based_on_visible_text(spark):
    low_quality_texts = [make_text(1, 49), "buy now " * 40, make_text(1, 60) + "$" * 7]
    labels = {make_text(1, 50): False} | dict.fromkeys(low_quality_texts, True)
    pages = frame(
        spark,
        [*((text, make_html_page(text)) for text in labels), ("", None)],
        PAGES_SCHEMA,
    )
    assert dict(label_by_content(pages).collect()) == labels | {"": None}


def test_predicts_low_quality_pages_on_unseen_hosts(spark):
    rng, rows = random.Random(1), []
    for i, name in enumerate(dict.fromkeys(words(1, 700))):
        is_generated = i % 4 == 0
        path = f"{rng.getrandbits(60):x}?s={i}" if is_generated else f"{name}/{i}"
        is_thin_content = rng.random() < (0.95 if is_generated else 0.02)
        rows.append(
            (
                f"https://{name}.example.org/{path}",
                make_html_page(make_text(i, 9 if is_thin_content else 70)),
            )
        )
    train_df, test_df = (
        frame(spark, split, PAGES_SCHEMA) for split in (rows[:400], rows[400:])
    )
    model = UrlFilter.fit(
        label_by_content(train_df), settings=BoostingParams(trees=3, depth=2)
    )
    metrics = model.evaluate(label_by_content(test_df))
    assert (
        metrics.precision > 0.85 and metrics.recall > 0.85 and metrics.base_rate < 0.3
    )


def test_suffix_statistics_do_not_leak_host_labels(spark):
    rows = [(f"http://h{i % 30}.example.org/{i}", i % 30 == 0) for i in range(900)]
    tld_stats = UrlFilter.fit(
        frame(spark, rows, LABELLED_URLS_SCHEMA), settings=BoostingParams(trees=0)
    ).suffixes["tld"]
    is_host_fold = F.col("fold") == F.pmod(F.hash(F.lit("h0.example.org")), F.lit(5))
    actual = tld_stats.select(is_host_fold, F.col("tld_blocked") > 0).collect()
    assert set(actual) == {(True, False), (False, True)}


def test_holdout_accuracy_with_feature_interactions(spark):
    rng, rows = random.Random(0), []
    for name in words(0, 600):
        depth = rng.randint(1, 6)
        n_params = rng.randint(0, 5)
        tld = rng.choice(["org", "com", "net", "invalid"])
        url = f"http://{name}.{tld}{'/p' * depth}?{'k=v&' * n_params}"
        rows.append((url, tld == "invalid" or (depth > 4) != (n_params > 3)))
    model = UrlFilter.fit(
        frame(spark, rows[:450], LABELLED_URLS_SCHEMA), 400, BoostingParams(trees=6)
    )
    classified = model.judge(frame(spark, rows[450:], LABELLED_URLS_SCHEMA)).collect()
    assert sum(
        row.blocked == (row.verdict == BLOCK) for row in classified
    ) >= 0.95 * len(classified)


def test_classifies_sample_pages_without_python_udfs(spark):
    classified = url_verdicts(spark, get_sample_dir())
    unmatched_rows = [row for row in classified.collect() if row.rule is None]
    assert len({row.block_score for row in unmatched_rows}) > 10
    assert all(
        (row.verdict == BLOCK) == (row.block_score > 0.5) for row in unmatched_rows
    )
    assert "Python" not in classified._jdf.queryExecution().executedPlan().toString()
