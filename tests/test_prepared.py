"""Prepared tables give the same results with fewer jobs and shuffles, and are ignored if stale."""

import shutil
from datetime import date

import pytest

from factorloom import MarketData, PanelFlow
from factorloom.jobs.prepare import prepare_tables
from factorloom.plans import queries
from factorloom.research.flow import ResearchFlow
from factorloom.sources.schemas import DAILY_TRADES, MARKET_CALENDAR
from factorloom.sources.sinks import write_tables
from tests import made_up
from tests.compare import assert_same_rows
from tests.probes import jobs_started


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    path = shutil.copytree(
        odd.folder, tmp_path_factory.mktemp("prepared") / "it's 100% 表"
    )
    prepare_tables(spark, str(path), buckets=5)
    return str(path)


def test_recorded_statistics_match_the_data(spark, odd, folder):
    data = MarketData.from_tables(spark, folder)
    trades = odd.frame("named_trades")
    assert data.statement_facts == {"longest_history": odd.flow().longest_history}
    stats = [data.trade_facts[name] for name in ("n_rows", "n_stocks", "busiest_day")]
    version_counts = trades.groupby(["stock_id", "trade_date"]).size()
    assert stats == [
        len(trades),
        pytest.approx(trades.stock_id.nunique(), rel=0.15),
        version_counts.max(),
    ]


def test_building_queries_and_preparing_again_trigger_no_spark_jobs(spark, odd, folder):
    with jobs_started(spark) as jobs:
        fundamentals_df = queries.assemble_fundamentals(spark, folder)
        flow = ResearchFlow(prepare_tables(spark, folder))
        assert flow.cross_sections and not flow.panel_keys.heavy_keys(
            flow.config.max_group_rows
        )
    assert not jobs
    assert_same_rows(fundamentals_df.toArrow(), odd.expected["assemble_fundamentals"])
    with jobs_started(spark) as jobs:
        queries.assemble_fundamentals(spark, odd.folder)
    assert jobs


def test_copied_directory_stays_prepared_until_trades_change(spark, tmp_path):
    days = [date(2020, 1, 2), date(2020, 1, 3)]
    rows = {
        MARKET_CALENDAR: made_up.calendar(days),
        DAILY_TRADES: [made_up.make_trade(1, days[0])],
    }
    write_tables(made_up.make_market_data(spark, rows), rows, str(tmp_path / "first"))
    assert not prepare_tables(spark, str(tmp_path / "first"), buckets=3).statement_facts

    copy_dir = str(shutil.copytree(tmp_path / "first", tmp_path / "it's a 100% copy"))
    flow = PanelFlow.open(spark, copy_dir)
    assert flow.stock_buckets == 3 and flow.stock_days.count() == 1

    late_trades = made_up.make_vendor_table(
        DAILY_TRADES, [made_up.make_trade(1, days[1])]
    )
    late_df = spark.createDataFrame(late_trades, DAILY_TRADES.source_schema)
    late_df.write.parquet(f"{copy_dir}/daily_trades.parquet", mode="append")
    flow = PanelFlow.open(spark, copy_dir)
    assert flow.stock_buckets is None and flow.stock_days.count() == 2
    assert prepare_tables(spark, copy_dir).trade_facts["n_rows"] == 2


def test_empty_tables_can_be_prepared(spark, tmp_path):
    made_up.write_tables(tmp_path, {})
    assert PanelFlow(prepare_tables(spark, str(tmp_path))).panel.count() == 0
