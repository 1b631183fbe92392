"""Check how often large tables are shuffled, since shuffle files are what fill a cluster's disks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from factorloom import MarketData, PanelConfig, PanelFlow
from factorloom.jobs.backfill import Backfill
from factorloom.jobs.block_matrix import BlockMatrix
from factorloom.jobs.prepare import prepare_tables
from factorloom.jobs.refresh import StoredPanel
from factorloom.models.queries import characteristic_risk_model
from factorloom.models.stock_years import find_peers_by_returns
from factorloom.operators.buckets import Buckets
from factorloom.research.flow import ResearchFlow
from factorloom.research.monthly import to_month_ends, cogroup_by_stock_month
from factorloom.research.queries import portfolio_backtest
from factorloom.session import settings_applied
from factorloom.sources.schemas import DAILY_TRADES, MARKET_CALENDAR
from factorloom.streaming.trades import TradeIngest, ValuationRatios
from tests import made_up
from tests.compare import assert_same_rows
from tests.probes import frames_written, get_shuffle_keys, count_shuffles_with_column

DAYS = made_up.weekdays("2019-12-01", "2020-01-31")


@pytest.fixture(autouse=True)
def nothing_counts_as_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with settings_applied(spark, settings):
        yield


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("eight-stocks")
    trades = [
        made_up.make_trade(stock, day, ret=(stock + i % 7) / 100)
        for stock in range(8)
        for i, day in enumerate(DAYS)
    ]
    made_up.write_tables(
        tables_dir, {MARKET_CALENDAR: made_up.calendar(DAYS), DAILY_TRADES: trades}
    )
    return str(tables_dir)


def test_refresh_writes_partitions_without_shuffling_computed_rows(
    spark, folder, tmp_path
):
    data = MarketData.from_tables(spark, folder)
    panel = StoredPanel(spark, str(tmp_path))
    early_df = data[DAILY_TRADES].where(F.col("trade_date") < DAYS[-5])
    late_df = data[DAILY_TRADES].where(F.col("trade_date") >= DAYS[-5])
    with frames_written() as written_dfs:
        panel.apply(
            "early", MarketData(lambda t: early_df if t == DAILY_TRADES else data[t])
        )
        panel.apply(
            "late",
            MarketData(lambda t: late_df if t == DAILY_TRADES else t.empty(spark)),
        )
    panel_dfs = [df for df in written_dfs if "volatility" in df.columns]
    assert [count_shuffles_with_column(df, "volatility") for df in panel_dfs] == [0, 0]
    assert_same_rows(panel.read().toArrow(), PanelFlow(data).panel.toArrow())


def test_buckets_scale_with_row_count_and_detect_skewed_keys(spark):
    df = spark.range(4_000_000).selectExpr(
        "IF(id % 10 = 0, 0, nullif(id % 999, 5)) AS stock_id"
    )
    buckets = Buckets.measure(df, "stock_id", max_rows=1_000_000)
    assert buckets.n >= 20 and set(buckets.busy) == {0, None}
    n_unskewed = buckets.quiet_rows(df).count()
    n_skewed = buckets.busy_rows(df).count()
    assert n_unskewed + n_skewed == 4_000_000 and 400_000 < n_skewed < 410_000


def test_backfill_writes_panel_without_shuffling_computed_values(
    spark, folder, tmp_path
):
    flow = PanelFlow.open(
        spark, folder, PanelConfig(first_output_year=2019, last_year=2020)
    )
    with frames_written() as written_dfs:
        Backfill(spark, str(tmp_path)).run(flow, years_per_step=1)
    assert [count_shuffles_with_column(df, "volatility") for df in written_dfs] == [
        0,
        0,
    ]
    panel = spark.read.parquet(str(tmp_path / "panel")).select(flow.panel.columns)
    assert_same_rows(panel.toArrow(), flow.panel.toArrow())


def test_prepared_panel_does_not_shuffle_stock_days_or_computed_values(
    spark, folder, tmp_path
):
    panel = PanelFlow(prepare_tables(spark, folder, str(tmp_path / "prepared"))).panel
    assert [
        count_shuffles_with_column(panel, name)
        for name in ("close", "day_ret", "volatility")
    ] == [1, 0, 0]
    assert_same_rows(panel.toArrow(), PanelFlow.open(spark, folder).panel.toArrow())


def test_panel_shuffles_trades_once_and_no_computed_values(spark, folder):
    panel = PanelFlow.open(spark, folder).panel
    assert [
        count_shuffles_with_column(panel, name)
        for name in ("close", "day_ret", "volatility")
    ] == [1, 0, 0]


@pytest.mark.parametrize("corrected", [False, True])
def test_stock_day_aggregation_and_windows_share_one_shuffle(spark, folder, corrected):
    panel = PanelFlow.open(spark, folder, PanelConfig(corrected=corrected)).latest_panel
    assert [
        count_shuffles_with_column(panel, name) for name in ("close", "day_ret")
    ] == [1, 0]


def test_value_portfolios_shuffle_market_caps_once(spark, folder):
    assert (
        count_shuffles_with_column(
            ResearchFlow.open(spark, folder).value_portfolios, "total_cap_k"
        )
        == 1
    )


def test_month_end_aggregation_adds_no_shuffle(spark, folder):
    month_ends = to_month_ends(PanelFlow.open(spark, folder).latest_panel)
    assert [
        count_shuffles_with_column(month_ends, name)
        for name in ("close", "day_ret", "volatility")
    ] == [1, 0, 0]


def test_wide_matrix_limits_blocks_per_task(spark, tmp_path):
    stock_days = spark.range(6_400).selectExpr(
        "id AS stock_id", "DATE '2020-01-02' AS trade_date"
    )
    cells = BlockMatrix.write(
        stock_days, F.col("stock_id"), str(tmp_path / "matrix")
    ).cells()
    cells = cells.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert sorted(cells.stock_id) == sorted(cells.value) == list(range(6_400))
    assert cells.groupby("task").block_no.nunique().max() <= 12


@pytest.mark.parametrize("kind", [ValuationRatios, TradeIngest])
def test_micro_batch_is_not_reshuffled_on_write(spark, folder, tmp_path, kind):
    job = kind(spark, MarketData.from_tables(spark, folder), str(tmp_path))
    with frames_written() as written_dfs:
        job.process(job.stream(), 0)
    assert written_dfs and not any(
        count_shuffles_with_column(df, "part") for df in written_dfs
    )
    assert job.result().count() == 8 * len(DAYS)


def test_large_peer_search_shuffles_return_vectors_once(spark):
    returns = spark.range(1_500 * 120).selectExpr(
        "id DIV 120 AS stock_id",
        "date_add(DATE '2020-01-01', int(id % 120)) AS trade_date",
        "hash(id) / 1e11 + hash(id DIV 720, id % 120) / 1e11 AS ret",
    )
    market_returns = returns.groupBy("trade_date").agg(F.avg("ret").alias("equal_ret"))
    with frames_written() as written_dfs:
        peers = find_peers_by_returns(returns, market_returns).toArrow().to_pandas()
    assert sum(count_shuffles_with_column(df, "unit") for df in written_dfs) == 1
    assert (
        len(peers) == 5 * 1_500
        and (peers.stock_id // 6 == peers.peer_id // 6).mean() > 0.95
    )


def test_reports_are_replicated_per_view_only_after_the_shuffle(odd):
    shuffle_keys = get_shuffle_keys(
        PanelFlow(odd.data, PanelConfig(corrected=True)).published
    )
    assert "stock_id" in shuffle_keys and "viewer" not in shuffle_keys


def test_backtest_does_not_shuffle_daily_returns_after_joining_holdings(spark, folder):
    backtest_df = portfolio_backtest(spark, folder)
    assert [
        count_shuffles_with_column(backtest_df, name) for name in ("ret", "days")
    ] == [0, 0]
    assert (
        backtest_df.where("gross_ret > 0").select("trade_date").distinct().count() == 23
    )


def test_cogroup_limits_partitions_per_month_and_preserves_daily_rows(spark):
    monthly_df = spark.range(600).selectExpr(
        "id DIV 6 AS stock_id", "make_date(2020, 1 + id % 6, 1) AS month_start", "id"
    )
    daily_df = monthly_df.where("id % 2 = 0").withColumn(
        "day", F.explode(F.lit([1, 2, 3]))
    )
    cogrouped_df = cogroup_by_stock_month(
        monthly_df.where("id >= 6"), daily_df, tasks=64
    ).selectExpr(
        "month_start",
        "rows[0].id AS id",
        "days.id AS owners",
        "spark_partition_id() AS task",
    )
    actual = cogrouped_df.toArrow().to_pandas()
    assert sorted(actual.id) == list(range(6, 600))
    assert [list(ids) for ids in actual.owners] == [
        [] if i % 2 else [i] * 3 for i in actual.id
    ]
    assert actual.groupby("month_start").task.nunique().max() == 2


def test_risk_model_reuses_regression_inputs_for_residuals(spark, folder):
    risks = characteristic_risk_model(spark, folder)
    assert [
        count_shuffles_with_column(risks, name) for name in ("ret", "days", "part")
    ] == [0, 0, 1]
    assert sorted(row.n_days for row in risks.collect()) == [0] * 8 + [23] * 8
