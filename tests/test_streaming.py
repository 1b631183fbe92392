"""Streaming results match batch results regardless of batch boundaries, restarts and replays."""

import os
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from factorloom.cli import STREAMS
from factorloom.session import settings_applied
from factorloom.sources.schemas import ANNOUNCEMENTS, DAILY_TRADES, MARKET_CALENDAR
from factorloom.streaming.base import StreamLayout, with_streaming_sources
from factorloom.streaming.reports import LatestReport
from factorloom.streaming.trades import TradeIngest
from tests import made_up
from tests.compare import assert_same_rows, newly_written


def write_to_inbox(table, inbox, name):
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / f"{name}.parquet")
    return inbox / f"{name}.parquet"


@pytest.mark.parametrize(
    "name", ["trade_ingest", "rolling_characteristics", "latest_report"]
)
def test_empty_inbox_returns_empty_result(spark, odd, tmp_path, name):
    job_cls, inbox = STREAMS[name], tmp_path / "inbox"
    inbox.mkdir()
    data = with_streaming_sources(
        spark, odd.data, dict.fromkeys(job_cls.feeds, str(inbox))
    )
    result = job_cls(spark, data, str(tmp_path / "job")).catch_up()
    assert_same_rows(result.toArrow(), odd.expected[name].slice(0, 0))


@pytest.mark.parametrize("asked, expected", [(None, 5), (3, 3)])
def test_state_partition_count_uses_layout_or_session_default(
    spark, tmp_path, asked, expected
):
    rows = [{"stock_id": 1, "period_end": date(2020, 3, 31)}]
    write_to_inbox(
        made_up.make_vendor_table(ANNOUNCEMENTS, rows), tmp_path / "inbox", "only"
    )
    data = with_streaming_sources(
        spark, made_up.make_market_data(spark, {}), {ANNOUNCEMENTS: f"{tmp_path}/inbox"}
    )
    job = LatestReport(
        spark, data, str(tmp_path), layout=StreamLayout(state_partitions=asked)
    )
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert job.catch_up().count() == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == expected


@pytest.mark.parametrize(
    "name, cost", [("market_totals", 2), ("rolling_characteristics", 1)]
)
def test_late_row_does_not_rewrite_other_stocks_or_dates(spark, tmp_path, name, cost):
    days = made_up.weekdays("2020-01-01", "2020-01-31")
    static_data = made_up.make_market_data(
        spark, {MARKET_CALENDAR: made_up.calendar(days)}
    )
    rows = [made_up.make_trade(stock, day) for stock in range(30) for day in days]
    write_to_inbox(
        made_up.make_vendor_table(DAILY_TRADES, rows[1:]), tmp_path / "inbox", "most"
    )
    data = with_streaming_sources(
        spark, static_data, {DAILY_TRADES: str(tmp_path / "inbox")}
    )
    job = STREAMS[name](spark, data, str(tmp_path / "job"))
    job.catch_up()
    write_to_inbox(
        made_up.make_vendor_table(DAILY_TRADES, rows[:1]), tmp_path / "inbox", "late"
    )
    with newly_written(tmp_path / "job") as written:
        job.catch_up()
    assert len(written) == cost


def test_new_announcement_writes_only_the_affected_stock(spark, tmp_path):
    rows = [{"stock_id": stock, "period_end": date(2020, 3, 31)} for stock in range(30)]
    write_to_inbox(
        made_up.make_vendor_table(ANNOUNCEMENTS, rows[1:]), tmp_path / "inbox", "most"
    )
    data = with_streaming_sources(
        spark, made_up.make_market_data(spark, {}), {ANNOUNCEMENTS: f"{tmp_path}/inbox"}
    )
    job = LatestReport(
        spark, data, f"{tmp_path}/job", layout=StreamLayout(state_partitions=2)
    )
    job.catch_up()
    write_to_inbox(
        made_up.make_vendor_table(ANNOUNCEMENTS, rows[:1]), tmp_path / "inbox", "late"
    )
    with newly_written(tmp_path / "job") as written:
        assert job.catch_up().count() == 30
    assert len(written) == 1


def test_ingest_deduplicates_across_newer_and_empty_batches(spark, tmp_path):
    days = made_up.weekdays("2020-01-01", "2020-01-03")
    static_data = made_up.make_market_data(
        spark, {MARKET_CALENDAR: made_up.calendar(days[:2])}
    )
    for batch_id, batch_days in enumerate([days[:1], days[1:], [], days[:1], days[2:]]):
        table = made_up.make_vendor_table(
            DAILY_TRADES, [made_up.make_trade(1, day) for day in batch_days]
        )
        os.utime(
            write_to_inbox(table, tmp_path / "inbox", batch_id), (0, 1e9 + batch_id)
        )
    data = with_streaming_sources(
        spark, static_data, {DAILY_TRADES: str(tmp_path / "inbox")}, files_per_batch=1
    )
    result = TradeIngest(spark, data, str(tmp_path / "job")).catch_up()
    statuses = sorted(result.select("trade_date", "status").collect())
    assert statuses == list(zip(days, ["accepted", "accepted", "closed_day"]))
