"""Test the panel's business rules on hand-computed cases, its invariants and its query plan."""

import math
import random
import re
from datetime import date
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorloom import Frame, MarketData, PanelConfig, PanelFlow
from factorloom.operators.groups import WholeGroups
from factorloom.operators.reshape import union_all
from factorloom.plans import daily, queries, statements
from factorloom.plans.reports import collapse_variants
from factorloom.research import factors, monthly, scores
from factorloom.research.flow import ResearchFlow
from factorloom.session import settings_applied
from factorloom.sources.schemas import (
    AMOUNT_TABLES,
    ANNOUNCEMENTS,
    DAILY_TRADES,
    MARKET_CALENDAR,
)
from factorloom.sources.scratch import materialize
from tests import made_up
from tests.compare import assert_same_rows

CORRECTED_CONFIG = PanelConfig(corrected=True)
DECEMBER = date(2019, 12, 31)
MARCH = date(2020, 3, 31)
JUNE = date(2020, 6, 30)
SEPTEMBER = date(2020, 9, 30)
DAYS = made_up.weekdays("2020-01-01", "2020-12-31")


@pytest.fixture
def flow_of(spark):
    def build_flow(*reports, trades=None, config=PanelConfig()):
        rows = made_up.make_reports(*reports)
        rows[MARKET_CALENDAR] = made_up.calendar(DAYS)
        rows[DAILY_TRADES] = (
            [made_up.make_trade(1, day) for day in DAYS] if trades is None else trades
        )
        return PanelFlow(made_up.make_market_data(spark, rows), config)

    return build_flow


def make_report(period_end, reported_date=None, **amounts):
    return {"period_end": period_end, "reported_date": reported_date, **amounts}


def collect_by_day(df, column):
    return dict(df.select("trade_date", column).collect())


def first_non_null_day(df, column):
    return min(
        day for day, value in collect_by_day(df, column).items() if value is not None
    )


def test_imputation_does_not_fill_from_rows_dropped_in_earlier_step(flow_of):
    flow = flow_of(
        make_report(MARCH, total_assets=0, total_liabilities=5),
        make_report(JUNE, total_assets=10, total_liabilities=None),
        make_report(SEPTEMBER, total_assets=None, total_liabilities=7),
    )
    columns = (
        "period_end",
        "total_assets",
        "total_liabilities",
        "depreciation",
        "total_equity",
    )
    assert flow.imputed.select(*columns).collect() == [(SEPTEMBER, 10, 7, 0, None)]


def test_lag_averages_report_variants_of_lagged_period(flow_of):
    flow = flow_of(
        make_report(MARCH, total_assets=10),
        make_report(MARCH, total_assets=20),
        make_report(JUNE),
    )
    assert (
        dict(flow.periods.select("period_end", "total_assets_lag1").collect())[JUNE]
        == 15
    )


@pytest.mark.parametrize(
    "config, kept", [(PanelConfig(), DECEMBER), (CORRECTED_CONFIG, MARCH)]
)
def test_late_annual_report_supersedes_next_quarter_only_in_default_mode(
    flow_of, config, kept
):
    reports = make_report(DECEMBER, date(2020, 4, 29)), make_report(
        MARCH, date(2020, 4, 25)
    )
    (row,) = flow_of(*reports, config=config).factors.collect()
    assert row.period_end == kept
    assert row.accrual is None, "no lag may come from a report that was not public yet"


def test_corrected_mode_does_not_fill_from_unpublished_report(flow_of):
    flow = flow_of(
        make_report(date(2019, 9, 30), net_profit=3),
        make_report(DECEMBER, date(2020, 4, 29), net_profit=4),
        make_report(MARCH, date(2020, 4, 25), net_profit=None),
        config=CORRECTED_CONFIG,
    )
    assert (
        dict(flow.factors.select("period_end", "recurring_profit").collect())[MARCH]
        == 3
    )


def test_reports_with_same_effective_date_deduplicate_to_latest_period(flow_of):
    flow = flow_of(
        make_report(DECEMBER, date(2020, 4, 24)), make_report(MARCH, date(2020, 4, 25))
    )
    effective_dates = flow.effective_reports.select("period_end", "effective_date")
    assert dict(effective_dates.collect()) == {MARCH: date(2020, 4, 27)}


@pytest.mark.parametrize("corrected", [False, True])
def test_annual_and_unmatched_reports_apply_only_in_corrected_mode(flow_of, corrected):
    flow = flow_of(
        make_report(DECEMBER, date(2020, 3, 19), net_profit=4),
        make_report(MARCH, date(2020, 4, 27), net_profit=5),
        trades=[made_up.make_trade(1, day) for day in DAYS if day != date(2020, 4, 28)],
        config=PanelConfig(corrected=corrected),
    )
    profit = collect_by_day(flow.report_values, "recurring_profit")
    actual = [profit[date(2020, *day)] for day in [(3, 19), (3, 20), (4, 27), (4, 29)]]
    assert actual == ([None, 4, 4, 5] if corrected else [None] * 4)


def test_roe_is_forward_filled_for_null_equity_and_infinite_for_zero_equity(flow_of):
    equity = {MARCH: 50, JUNE: None, SEPTEMBER: 0}
    flow = flow_of(
        *(make_report(day, net_profit=10, total_equity=e) for day, e in equity.items())
    )
    roe = collect_by_day(flow.report_values, "roe")
    assert [roe[date(2020, month, 15)] for month in (5, 9, 12)] == [0.2, 0.2, math.inf]


def test_rolling_values_require_min_observations(flow_of):
    rolling_df = flow_of().rolling_values
    assert first_non_null_day(rolling_df, "volatility") == DAYS[15]
    assert first_non_null_day(rolling_df, "abnormal_turnover") == DAYS[139]
    reversal = collect_by_day(rolling_df, "reversal")
    assert (reversal[DAYS[15]], reversal[DAYS[20]]) == pytest.approx(
        (1.01**15, 1.01**20)
    )
    assert collect_by_day(rolling_df, "volatility")[DAYS[15]] == 0


def test_rolling_window_excludes_current_day(flow_of):
    trades = [
        made_up.make_trade(1, day, ret=0.5 if day == DAYS[200] else 0.01)
        for day in DAYS
    ]
    rolling_max = collect_by_day(
        flow_of(trades=trades).rolling_values, "volatility_max"
    )
    assert [rolling_max[DAYS[i]] for i in (200, 201, 220, 221)] == [
        0.01,
        0.5,
        0.5,
        0.01,
    ]


@pytest.mark.parametrize("config", [PanelConfig(), CORRECTED_CONFIG])
def test_reports_apply_only_after_announcement_date(odd, config):
    df = odd.flow(config).report_values.where(F.isnotnull("announce_date"))
    n_rows, n_lookahead = df.agg(
        F.count("*"), F.count_if(df.announce_date >= df.trade_date)
    ).first()
    assert n_rows > 0 and n_lookahead == 0


def test_panel_does_not_depend_on_input_order_or_partitioning(odd, unmerged_partitions):
    repartitioned = MarketData(lambda table: odd.data[table].repartition(5))
    assert_same_rows(
        PanelFlow(repartitioned).panel.toArrow(), odd.expected["daily_panel"]
    )


def test_empty_market_produces_empty_panel(spark, odd):
    panel = PanelFlow(made_up.make_market_data(spark, {})).panel.toArrow()
    assert_same_rows(panel, odd.expected["daily_panel"].slice(0, 0))


def test_compact_duplicates_preserves_last_values_and_means(spark):
    rng, strategy = random.Random(9), WholeGroups()
    keys = [
        {"stock_id": s, "period_end": p}
        for s in range(300)
        for p in (MARCH, JUNE, SEPTEMBER)
    ]
    rows = {
        table: [
            key
            | {name: rng.choice([None, 0.0, rng.random()]) for name in table.amounts}
            for key in keys
            for _ in range(rng.randrange(5))
        ]
        for table in AMOUNT_TABLES
    }
    flow = PanelFlow(made_up.make_market_data(spark, rows | {ANNOUNCEMENTS: keys}))
    results = []
    for tables in (
        statements.compact_duplicates(flow.amount_tables, strategy),
        flow.amount_tables,
    ):
        variants = statements.join_statements(flow.announced, tables, strategy)
        imputed = statements.impute(
            statements.count_variants(variants, strategy), strategy
        )
        results.append(collapse_variants(imputed).toArrow())
    assert_same_rows(*results)


def test_heavily_duplicated_stock_does_not_affect_other_stocks(spark, odd, tmp_path):
    rows = made_up.make_edge_case_market()
    for table in AMOUNT_TABLES:
        rows[table] += [{"stock_id": 999, "period_end": MARCH}] * 16
    made_up.write_tables(tmp_path, rows)
    assert (
        PanelFlow.open(spark, str(tmp_path)).longest_history
        > PanelConfig().max_group_rows
    )
    resolved = queries.resolve_report_order(spark, str(tmp_path))
    assert_same_rows(resolved.toArrow(), odd.expected["resolve_report_order"])


def test_duplicate_reports_do_not_cause_join_explosion(flow_of):
    """A naive join of five tables with 1,000 rows each for one key would produce 10**15 rows."""
    duplicates = [
        make_report(MARCH, total_assets=n, net_profit=n) for n in range(1, 1_001)
    ]
    periods = flow_of(*duplicates, make_report(JUNE, net_profit=None)).periods
    rows = periods.select("period_end", "net_profit", "total_assets_lag1").collect()
    assert sorted(rows) == [(MARCH, 1_000, None), (JUNE, 1_000, 500.5)]


def test_splitting_large_cross_sections_preserves_results(odd, unmerged_partitions):
    flow = odd.flow()
    block_strategy = ResearchFlow(
        odd.data, PanelConfig(max_group_rows=5)
    ).cross_sections
    standardized = scores.standardize(flow.values, block_strategy).drop(
        "size", "next_ret"
    )
    assert_same_rows(
        standardized.toArrow(), odd.expected["standardized_characteristics"]
    )

    investable = monthly.mark_investable(
        flow.returns, flow.calendar, block_strategy
    ).where("investable")
    stocks = flow.month_ends.join(investable, monthly.STOCK_MONTH_KEY, "left_semi")
    members = factors.double_sort(stocks, block_strategy, "ep").withColumnRenamed(
        "signal_group", "ep_group"
    )
    assert_same_rows(members.toArrow(), odd.expected["size_ep_portfolios"])


def test_return_matrix_matches_pivoted_dense_grid(odd):
    returns = odd.frame("dense_return_grid")
    grid = returns.pivot(index="trade_date", columns="stock_id", values="ret")
    for requested_ids, expected_ids in [
        (None, grid.columns),
        ([9, 2, 9, 404], [9, 2, 404]),
    ]:
        matrix = odd.run(
            partial(queries.stock_return_matrix, stock_ids=requested_ids)
        ).to_pandas()
        expected = grid.reindex(columns=expected_ids).add_prefix("stock_").reset_index()
        pd.testing.assert_frame_equal(matrix, expected, check_names=False)


def test_return_matrix_includes_all_stocks(spark, tmp_path):
    trades = [
        made_up.make_trade(stock, DAYS[0], ret=stock / 1_000) for stock in range(150)
    ]
    made_up.write_tables(
        tmp_path, {MARKET_CALENDAR: made_up.calendar(DAYS), DAILY_TRADES: trades}
    )
    (row,) = queries.stock_return_matrix(spark, str(tmp_path)).collect()
    assert list(row[1:]) == [trade["ret"] for trade in trades]
    with settings_applied(spark, {"spark.sql.pivotMaxValues": "149"}):
        blocks = (
            queries.stock_return_matrix(spark, str(tmp_path))
            .orderBy("block_no")
            .collect()
        )
    assert [block[:2] for block in blocks] == [
        (DAYS[0], block_no) for block_no in (1, 2, 3)
    ]
    assert [stock for block in blocks for stock in block.stock_ids] == list(range(150))
    assert [ret for block in blocks for ret in block[3:]] == [*row[1:], *[None] * 42]


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("config", [PanelConfig(), CORRECTED_CONFIG])
def test_panel_plan_has_no_python_udfs_or_nested_loop_joins(odd, config, capsys):
    plan = capture_plan(odd.flow(config).panel, capsys)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|SortAggregate", plan)


def test_rolling_plan_prunes_columns_and_uses_single_window(odd, capsys):
    rolling_df = odd.flow().rolling_values.select(
        "volatility", "reversal", "abnormal_turnover"
    )
    plan = capture_plan(rolling_df, capsys)
    assert "GreaterThanOrEqual(trddt,2005-01-01)" in plan
    assert "ReadSchema: struct<stkcd:bigint,trddt:date,dretwd:double>" in plan
    assert len(re.findall(r"Arguments: \[.*windowspecdefinition\(stock_id", plan)) == 1


def test_factor_returns_scan_daily_returns_once_and_skip_rolling_windows(
    odd, capsys, monkeypatch
):
    plans = []
    dataframe_cls = type(odd.data[DAILY_TRADES])
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(capture_plan(df, capsys)) or checkpoint(df),
    )
    plans.append(capture_plan(ResearchFlow(odd.data).factor_returns, capsys))
    assert len(re.findall("ReadSchema: .*dretwd", "".join(plans))) == 1
    assert not re.search("ret_slot|stddev", "".join(plans))


def with_skewed_stock_day(trades, tasks, **overrides):
    """Union two copies of ``trades`` with a third set to one stock-day, with ``overrides`` applied."""
    values = {"stock_id": 2, "trade_date": date(2023, 3, 1), "year": 2023, **overrides}
    dtypes = dict(trades.dtypes)
    hot_key_df = trades.withColumns(
        {name: F.lit(values[name]).cast(dtypes[name]) for name in values}
    )
    return materialize(union_all([trades, trades, hot_key_df]).repartition(tasks))


def test_skewed_stock_day_join_is_split_across_tasks(spark, odd, unmerged_partitions):
    """Spark's skewed partition size thresholds are scaled down to match the test data."""
    flow = odd.flow()
    trades = with_skewed_stock_day(flow.trades, tasks=16)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with settings_applied(spark, skew_join_conf):
        shared_values = daily.select_shared_values(flow.day_values, flow.config)
        panel = daily.build_panel_by_join(trades, shared_values, flow.config)
        partition_ids = (
            panel.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pandas()
        )
    assert len(partition_ids) == trades.count()
    assert partition_ids.value_counts(normalize=True).max() < 0.1


def test_skewed_stock_day_join_is_split_without_aqe(spark, odd):
    flow = odd.flow()
    config = PanelConfig(max_group_rows=500)
    trades = with_skewed_stock_day(
        flow.trades, tasks=48, received_at="2023-03-01 18:00"
    )
    shared_values = materialize(daily.select_shared_values(flow.day_values, config))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings_applied(spark, no_aqe_conf):
        panels = [
            daily.build_panel_by_join(trades, shared_values, cfg)
            for cfg in (config, flow.config)
        ]
        split, unsplit = (
            df.withColumn("task", F.spark_partition_id()).toArrow() for df in panels
        )
    partition_shares = [
        table["task"].to_pandas().value_counts(normalize=True)
        for table in (split, unsplit)
    ]
    assert partition_shares[0].max() < 0.1 and partition_shares[1].max() > 0.33
    assert_same_rows(split.drop_columns("task"), unsplit.drop_columns("task"))


def test_invalid_config_raises_value_error():
    with pytest.raises(ValueError):
        Frame(size=20, skip=1, min_obs=21)
    with pytest.raises(ValueError):
        PanelConfig(first_output_year=2001)
