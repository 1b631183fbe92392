"""Test the panel operators against hand-computed cases and brute-force references."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom import Frame
from factorloom.operators import asof, axis, dedupe, reshape
from factorloom.operators.groups import SplitGroups, WholeGroups, choose_group_strategy
from factorloom.operators.quantiles import exact_medians, with_percentiles
from factorloom.operators.rolling import Rolling
from factorloom.sources.scratch import create_local_dataframe

MARCH = date(2020, 3, 31)
JUNE = date(2020, 6, 30)
SEPTEMBER = date(2020, 9, 30)


def to_pandas_sorted_by_id(df):
    return df.toArrow().to_pandas().sort_values("id", ignore_index=True)


@pytest.fixture(params=[WholeGroups, SplitGroups])
def groups(request, unmerged_partitions):
    return request.param()


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with two thirds of the rows in one group and a third of the values tied."""
    rng = random.Random(1)
    values = [rng.choices([None, 0.0, rng.gauss()], [1, 2, 3])[0] for _ in range(900)]
    rows = [
        (i, 0 if i % 3 else rng.randrange(1, 30), value)
        for i, value in enumerate(values)
    ]
    return create_local_dataframe(
        spark, [*rows, (900, 30, None)], "id int, key int, value double"
    )


def test_block_strategy_is_chosen_only_above_max_group_rows():
    assert isinstance(choose_group_strategy(10, max_group_rows=10), WholeGroups)
    assert isinstance(choose_group_strategy(11, max_group_rows=10), SplitGroups)


def test_forward_fill_matches_pandas(groups, skewed):
    filled = to_pandas_sorted_by_id(groups.fill(skewed, ["key"], ["id"], ["value"]))
    np.testing.assert_array_equal(
        filled.value, to_pandas_sorted_by_id(skewed).groupby("key").value.ffill()
    )


def test_forward_fill_propagates_across_all_null_blocks(spark, groups):
    df = spark.range(400).select(
        "id", F.lit(1).alias("key"), F.expr("if(id = 3, 7, null) value")
    )
    assert (
        to_pandas_sorted_by_id(
            groups.fill(df, ["key"], ["id"], ["value"])
        ).value.count()
        == 397
    )


def test_ranks_and_percentiles_match_pandas(groups, skewed):
    non_null_df = skewed.dropna()
    values = to_pandas_sorted_by_id(non_null_df).groupby("key").value
    ranked = to_pandas_sorted_by_id(groups.rank(non_null_df, ["key"], "value", "id"))
    np.testing.assert_array_equal(ranked.position, values.rank(method="first"))
    np.testing.assert_array_equal(ranked.n, values.transform("count"))

    mean_rank_df = groups.mean_rank(non_null_df, ["key"], "value", "id")
    result = to_pandas_sorted_by_id(
        with_percentiles(mean_rank_df, groups, ["key"], "value", low=0.01, top=1.0)
    )
    np.testing.assert_array_equal(result.mean_rank, values.rank())
    np.testing.assert_allclose(result.low, values.transform("quantile", 0.01))
    np.testing.assert_array_equal(result.top, values.transform("max"))


def test_rank_shares_match_pandas_percentile_ranks(groups, skewed):
    result = to_pandas_sorted_by_id(groups.rank_shares(skewed, "key", ["value"], "id"))
    np.testing.assert_array_equal(
        result.value, to_pandas_sorted_by_id(skewed).groupby("key").value.rank(pct=True)
    )


@pytest.mark.parametrize("how, extra", [("left", set()), ("full", {(3, None, "z")})])
def test_outer_joins_fan_out_on_duplicate_keys(spark, groups, how, extra):
    left = create_local_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c")], "key int, x string"
    )
    right = create_local_dataframe(
        spark, [(1, "p"), (1, "q"), (3, "z")], "key int, y string"
    )
    expected = {(1, x, y) for x in "ab" for y in "pq"} | {(2, "c", None)} | extra
    joined = groups.join([left, right], ["key"], how).collect()
    assert len(joined) == len(expected) and set(map(tuple, joined)) == expected


@pytest.mark.parametrize("max_group_rows", [10, 10**6])
def test_exact_medians_match_pandas(spark, unmerged_partitions, max_group_rows):
    df = spark.range(60_003).select(
        "id",
        F.expr("CASE WHEN id < 1 THEN 1 WHEN id < 3 THEN 2 ELSE 3 END").alias("key"),
        F.exp(F.xxhash64("id") / 2.0**60).alias("spread"),
        F.expr("if(id % 5 = 0, null, double(id % 2))").alias("tied"),
    )
    medians = exact_medians(
        df, ["key"], ["spread", "tied"], "name", max_group_rows
    ).collect()
    expected = (
        to_pandas_sorted_by_id(df)
        .groupby("key")[["spread", "tied"]]
        .median()
        .stack()
        .dropna()
    )
    assert {(row.key, row.name): row.median for row in medians} == expected.to_dict()


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = create_local_dataframe(
        spark, [(1, 2, 5.0), (1, 1, None), (1, 3, None)], "k int, seq int, v double"
    )
    assert tuple(dedupe.keep_first(df, ["k"], "seq").first()) == (1, 1, None)
    assert tuple(dedupe.keep_last(df, ["k"], "seq").first()) == (1, 3, None)


def test_union_fills_missing_columns_with_null(spark):
    dfs = create_local_dataframe(
        spark, [(1, 2)], "a int, b int"
    ), create_local_dataframe(spark, [(3,)], "b int")
    assert list(map(tuple, reshape.union_all(dfs).collect())) == [(1, 2), (None, 3)]


@pytest.mark.parametrize(
    "others, lag", [([(2, JUNE, 5.0)], None), ([(2, JUNE, None)], 10.0)]
)
def test_slot_lag_uses_axis_shared_by_all_entities(spark, others, lag):
    rows = [(1, MARCH, 10.0), (1, SEPTEMBER, 30.0), *others]
    df = create_local_dataframe(spark, rows, "id int, day date, value double")
    indexed_df = axis.with_slots(
        df, axis.build_slot_axis(df, "day", slot="value"), "day"
    )
    lags = indexed_df.withColumn(
        "lag", axis.slot_lag("value", ["id"], "slot", 1)
    ).collect()
    assert {row.day: row.lag for row in lags} == {
        MARCH: None,
        JUNE: None,
        SEPTEMBER: lag,
    }


def test_slot_axis_rejects_non_date_column(spark):
    with pytest.raises(TypeError):
        axis.build_slot_axis(spark.range(3), "id", slot="id")


@pytest.mark.parametrize(
    "frame", [Frame(20, 1, 15), Frame(250, 20, 120), Frame(3, 0, 2)]
)
def test_rolling_statistics_handle_gaps_total_loss_and_extreme_outlier(spark, frame):
    rng = random.Random(2)
    returns_by_slot = {
        slot: rng.gauss(0, 0.02) for slot in range(700) if rng.random() < 0.85
    }
    returns_by_slot |= {30: 1e18, 400: -1.0, 401: None}
    df = create_local_dataframe(
        spark,
        [(1, *item) for item in returns_by_slot.items()],
        "k int, id int, x double",
    )
    rolling = Rolling(["k"], "id", frame)
    x = F.col("x")
    brute_force = {
        rolling.mean: np.mean,
        rolling.std: lambda window: np.std(window, ddof=1),
        rolling.max: np.max,
        rolling.growth: lambda window: np.prod(1 + window),
    }
    result = to_pandas_sorted_by_id(
        df.withColumns({method.__name__: method(x) for method in brute_force})
    )
    series = pd.Series(returns_by_slot, dtype=float).sort_index().dropna()
    windows = [
        series.loc[slot - frame.reach : slot - frame.skip].to_numpy()
        for slot in result.id
    ]
    for method, statistic in brute_force.items():
        expected = [
            statistic(w) if len(w) >= frame.min_obs else np.nan for w in windows
        ]
        np.testing.assert_allclose(
            result[method.__name__], expected, rtol=1e-11, atol=1e-17
        )


def test_next_day_is_strictly_later_regardless_of_gap(spark):
    friday = date(2020, 4, 24)
    monday = date(2020, 4, 27)
    cases = {date(1990, 1, 1): friday, friday: monday, date(2020, 4, 25): monday}
    cases |= {monday: None, None: None}
    df = create_local_dataframe(spark, [(day,) for day in cases], "day date")
    calendar = create_local_dataframe(spark, [(monday,), (friday,)], "open date")
    assert dict(asof.with_next_day(df, calendar, "day", "next").collect()) == cases
    empty_calendar_result = asof.with_next_day(df, calendar.limit(0), "day", "next")
    assert dict(empty_calendar_result.collect()) == dict.fromkeys(cases)


def test_interval_join_forward_fills_columns_independently(spark):
    events = create_local_dataframe(
        spark,
        [(1, MARCH, 1, 10), (1, JUNE, 2, None)],
        "id int, since date, a int, b int",
    )
    one_day = timedelta(days=1)
    cases = {
        MARCH - one_day: (None, None),
        MARCH: (1, 10),
        JUNE - one_day: (1, 10),
        SEPTEMBER: (2, 10),
    }
    df = create_local_dataframe(
        spark, [(1, day) for day in cases] * 2, "id int, day date"
    )
    intervals = asof.build_monthly_intervals(
        events, ["id"], "since", date(2020, 1, 1), SEPTEMBER
    )
    joined = asof.join_intervals(df, intervals, ["id"], "day").collect()
    assert len(joined) == 8 and {row.day: (row.a, row.b) for row in joined} == cases
