"""Tests for jobs that write tables: outputs, recovery after interruption and idempotency."""

import json
from datetime import date
from functools import partial

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from factorloom import PanelConfig, PanelFlow
from factorloom.jobs import queries
from factorloom.jobs.backfill import Backfill
from factorloom.jobs.refresh import StoredPanel
from factorloom.quality.queries import validate_inputs
from factorloom.sources.schemas import DAILY_TRADES, MARKET_CALENDAR
from factorloom.sources.sinks import read_written_table
from tests import made_up
from tests.compare import assert_same_rows, newly_written


class InterruptedAt2022(Backfill):
    def record(self, year, run_no, config):
        if year == 2022:
            raise InterruptedError
        super().record(year, run_no, config)


def test_interrupted_backfill_resumes_without_reprocessing_or_duplicates(
    spark, odd, tmp_path
):
    flow, panel_dir = odd.flow(), tmp_path / "panel"
    spark.range(1).write.parquet(str(panel_dir / "year=2010"))
    with pytest.raises(InterruptedError):
        InterruptedAt2022(spark, str(tmp_path)).run(flow, years_per_step=8)
    completed_files = sorted(panel_dir.glob("year=2007/*"))

    backfill = Backfill(spark, str(tmp_path))
    with pytest.raises(ValueError, match="other settings"):
        backfill.run(odd.flow(PanelConfig(corrected=True)))
    assert backfill.run(flow) == [2022, 2023, 2024]
    assert backfill.run(flow) == []
    assert sorted(panel_dir.glob("year=2007/*")) == completed_files
    assert_same_rows(
        read_written_table(flow.panel, str(panel_dir)).toArrow(),
        odd.expected["daily_panel"],
    )
    summary = {
        row.year: (row.run_no, row.n_rows > 0) for row in backfill.summary().collect()
    }
    assert [summary[year] for year in (2007, 2010, 2022)] == [
        (1, True),
        (1, False),
        (2, True),
    ]


def test_late_trade_rewrites_only_affected_years_of_its_bucket(spark, tmp_path):
    days = made_up.weekdays("2019-12-01", "2020-02-28")
    rows = [made_up.make_trade(stock, day) for stock in range(64) for day in days]
    late_trade = made_up.make_trade(5, days[40], ret=0.5)
    calendar = {MARKET_CALENDAR: made_up.calendar(days)}
    panel = StoredPanel(spark, str(tmp_path))
    panel.apply(
        "all", made_up.make_market_data(spark, {**calendar, DAILY_TRADES: rows})
    )
    with newly_written(tmp_path / "panel") as written_rows:
        panel.apply(
            "late", made_up.make_market_data(spark, {DAILY_TRADES: [late_trade]})
        )
    assert {row["year"] for row in written_rows} == {2020} and len(written_rows) < len(
        rows
    ) / 10
    full_rebuild = PanelFlow(
        made_up.make_market_data(spark, {**calendar, DAILY_TRADES: [*rows, late_trade]})
    )
    assert_same_rows(panel.read().toArrow(), full_rebuild.panel.toArrow())
    with pytest.raises(ValueError, match="was built with buckets"):
        StoredPanel(spark, str(tmp_path), buckets=3).apply("other", full_rebuild.data)


def test_first_return_for_date_shifts_rolling_windows_of_other_stocks(spark, tmp_path):
    days = made_up.weekdays("2020-01-01", "2020-03-31")
    initial_trades = [
        made_up.make_trade(1, day, ret=i / 100) for i, day in enumerate(days) if i != 30
    ]
    late_trades = [made_up.make_trade(2, days[30])]
    calendar = {MARKET_CALENDAR: made_up.calendar(days)}
    panel = StoredPanel(spark, str(tmp_path))
    panel.apply(
        "early",
        made_up.make_market_data(spark, {**calendar, DAILY_TRADES: initial_trades}),
    )
    panel.apply("late", made_up.make_market_data(spark, {DAILY_TRADES: late_trades}))
    panel.apply("nothing", made_up.make_market_data(spark, {}))
    full_rebuild = PanelFlow(
        made_up.make_market_data(
            spark, {**calendar, DAILY_TRADES: initial_trades + late_trades}
        )
    )
    assert_same_rows(panel.read().toArrow(), full_rebuild.panel.toArrow())
    with pytest.raises(ValueError, match="was built with"):
        StoredPanel(spark, str(tmp_path), PanelConfig(corrected=True)).apply(
            "other", full_rebuild.data
        )


def test_every_income_line_is_either_stored_or_quarantined(odd, tmp_path):
    parsed_lines = odd.run(partial(queries.ingest_income_csv, output=str(tmp_path)))
    valid_lines = parsed_lines.filter(parsed_lines["problem"].is_null()).drop_columns(
        "problem"
    )
    assert_same_rows(pq.read_table(tmp_path / "income"), valid_lines)
    quarantine = pq.read_table(tmp_path / "income_quarantine").to_pylist()
    assert len(quarantine) == len(parsed_lines) - len(valid_lines)
    truncated_line = dict(
        file_id=3,
        line_no=17,
        file_name="下载 (3).csv",
        raw_text="3,Oak",
        problem="bad_stock",
    )
    assert truncated_line in quarantine


def test_stores_accepted_announcements_and_quarantines_rejected(odd, tmp_path):
    parsed_lines = odd.run(
        partial(queries.ingest_announcement_csv, output=str(tmp_path))
    )
    accepted_lines = parsed_lines.filter(pc.field("status") == "kept").drop_columns(
        "status"
    )
    assert_same_rows(pq.read_table(tmp_path / "announcements"), accepted_lines)
    assert accepted_lines.sort_by("stock_id")["reported_date"].to_pylist() == [
        None,
        date(2020, 4, 2),
    ]
    quarantine = pq.read_table(tmp_path / "announcements_quarantine").sort_by("line_no")
    assert quarantine["line_no"].to_pylist() == [2, 5]
    assert quarantine["raw_text"][1].as_py() == ",2020-04-28,,2020-03-31"


def test_validation_failure_records_match_counts(odd, tmp_path):
    counts_df = odd.run(partial(validate_inputs, output=str(tmp_path))).to_pandas()
    failures_df = pd.read_parquet(tmp_path / "failures")
    failures_per_rule = failures_df.groupby("rule").n_rows.sum()
    assert failures_per_rule.to_dict() == dict(zip(counts_df.rule, counts_df.n_failed))
    undated_df = failures_df[failures_df.rule == "announcement_undated"]
    assert set(undated_df.table_name) == {"announcements"}
    assert {json.loads(record)["reported_date"] for record in undated_df.record} == {
        None
    }
