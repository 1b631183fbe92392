"""End-to-end CLI tests, from raw exports to output tables."""

from datetime import date

import pandas as pd
import pytest

from factorloom import PanelConfig, PanelFlow
from factorloom.cli import main, get_named_queries
from factorloom.jobs.refresh import StoredPanel
from factorloom.sources.schemas import DAILY_TRADES, MARKET_CALENDAR
from tests import made_up

DAYS = made_up.weekdays("2030-01-01", "2030-06-28")
TRADES = [made_up.make_trade(1, day) for day in DAYS]
SAMPLE_PERIOD_ARGS = [
    "--last-period",
    "2030-12-31",
    "--first-output-year",
    "2030",
    "--last-year",
    "2030",
]
LOCATION_OVERRIDE_ARGS = ["--location", "market_calendar=日历.csv"]


@pytest.fixture
def run(spark, tmp_path):
    tables = made_up.make_reports(
        {"period_end": date(2029, 12, 31), "total_equity": 4.0}
    )
    tables[MARKET_CALENDAR] = made_up.calendar(DAYS)
    tables[DAILY_TRADES] = TRADES
    made_up.write_exports(tmp_path / "exports", tables)
    (tmp_path / "exports" / "market_calendar.csv").rename(
        tmp_path / "exports" / "日历.csv"
    )

    def run_command(command, input_dir, output_dir, *options):
        main(
            [
                command,
                f"--input={tmp_path / input_dir}",
                f"--output={tmp_path / output_dir}",
                *options,
            ]
        )

    return run_command


@pytest.mark.parametrize("command", ["build", "backfill"])
def test_applies_corrected_mode_and_sample_period_options(run, tmp_path, command):
    run(
        command,
        "exports",
        "out",
        "--corrected",
        *SAMPLE_PERIOD_ARGS,
        *LOCATION_OVERRIDE_ARGS,
    )
    panel = pd.read_parquet(tmp_path / "out" / "panel")
    assert len(panel) == len(DAYS)
    assert panel.dropna(subset="roe").trade_date.min() == date(2030, 5, 1)


def test_single_table_refresh_restates_report(spark, run, tmp_path):
    period = {"period_end": date(2030, 3, 31)}
    tables = made_up.make_reports(period, period)
    tables |= {MARKET_CALENDAR: made_up.calendar(DAYS), DAILY_TRADES: TRADES}
    made_up.write_exports(tmp_path / "one", tables)
    made_up.write_exports(
        tmp_path / "two", made_up.make_reports({**period, "net_profit": 7.0})
    )
    run("refresh", "one", "out", "--delivery", "one", *SAMPLE_PERIOD_ARGS)
    run(
        "refresh",
        "two",
        "out",
        "--delivery",
        "two",
        *SAMPLE_PERIOD_ARGS,
        "--tables",
        "income_statements",
    )
    panel = (
        StoredPanel(spark, str(tmp_path / "out"), PanelConfig(last_year=2030))
        .read()
        .collect()
    )
    assert len(panel) == len(DAYS)
    assert {row.recurring_profit for row in panel} == {None, 7}


def test_query_and_stream_read_loaded_tables(run, tmp_path):
    run("load", "exports", "tables", *LOCATION_OVERRIDE_ARGS)
    run("query", "tables", "out", "announcement_dates")
    dates_df = pd.read_parquet(tmp_path / "out" / "announcement_dates")
    assert dates_df.announce_date.tolist() == [date(2030, 4, 30)]

    (tmp_path / "tables" / "daily_trades.parquet").rename(tmp_path / "daily_trades")
    run("stream", "tables", "live", "delivery_monitor", "--inbox", str(tmp_path))
    (output_path,) = (tmp_path / "live" / "tables" / "hours").iterdir()
    assert pd.read_parquet(output_path).n_rows.sum() == len(DAYS)


def test_return_matrix_has_requested_stocks_in_order(run, tmp_path):
    run(
        "load",
        "exports",
        "tables",
        *LOCATION_OVERRIDE_ARGS,
        "--tables",
        "daily_trades",
        "market_calendar",
    )
    run(
        "query",
        "tables",
        "out",
        "stock_return_matrix",
        *SAMPLE_PERIOD_ARGS,
        "--stocks",
        "7",
        "1",
    )
    matrix_df = pd.read_parquet(tmp_path / "out" / "stock_return_matrix")
    assert list(matrix_df) == ["trade_date", "stock_7", "stock_1"]


def test_prepares_loaded_tables_and_exports_matrix_in_blocks(
    spark, run, tmp_path, capsys
):
    run("load", "exports", "tables", *LOCATION_OVERRIDE_ARGS, "--buckets", "3")
    main(["prepare", "--input", str(tmp_path / "tables")])
    assert f"{len(DAYS)} trade rows prepared" in capsys.readouterr().out
    assert PanelFlow.open(spark, str(tmp_path / "tables")).stock_buckets == 3
    run(
        "query",
        "tables",
        "out",
        "export_full_return_matrix",
        *SAMPLE_PERIOD_ARGS,
        "--block-width",
        "2",
    )
    block_df = pd.read_parquet(
        tmp_path / "out" / "return_matrix" / "blocks" / "block_no=1"
    )
    assert block_df.to_dict("list") == {
        "trade_date": DAYS,
        "column_1": [0.01] * len(DAYS),
    }


def test_loads_downloads_directory_for_csv_ingestion(run, tmp_path):
    file_contents = {
        "income/下载 100%.csv": "\ufeffStkcd,Accper,Typrep,B002000000\r\n1,2030-03-31,A,5\r\n\r\n",
        "income/old (9)/下载+ (2).csv": "",
        "announcements/a (2).csv": " Stkcd\n",
    }
    for name, text in {**file_contents, "income/a (3).csv.bak": "x"}.items():
        (tmp_path / "raw files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw files" / name).write_bytes(text.encode())
    for _ in range(2):
        run("load", "raw files", "tables", "--tables", "--downloads", ".")
    files_df = pd.read_parquet(tmp_path / "tables" / "csv_exports.parquet").sort_values(
        "file_name"
    )
    assert dict(zip(files_df.file_name, files_df.csv_text)) == file_contents and list(
        files_df.file_id
    ) == [2, 2, 0]
    run("query", "tables", "out", "ingest_income_csv")
    assert pd.read_parquet(tmp_path / "out" / "income").net_profit.tolist() == [5]

    (tmp_path / "raw files" / "income" / "twin (2).csv").write_text("x")
    with pytest.raises(SystemExit, match="1"):
        run("load", "raw files", "tables", "--tables", "--downloads", ".")


@pytest.mark.parametrize("command", ["build", "backfill", "refresh"])
def test_preserves_extra_trade_columns_with_special_or_conflicting_names(
    spark, run, tmp_path, command
):
    unchanged_columns = [
        "Feed.hour 时",
        "a`b",
        "trade_month",
        "day_ret",
        "is_open",
        "part",
        "stale_from",
    ]
    column_mapping = {name: name for name in unchanged_columns}
    column_mapping |= {
        "Month": "trade_month_",
        "Turnover": "trade_turnover",
        "RET": "trade_ret",
    }
    trades_path = tmp_path / "exports" / "daily_trades" / "first.pq"
    pd.read_parquet(trades_path).assign(
        **{name: name for name in column_mapping}
    ).to_parquet(trades_path)
    if command == "refresh":
        for delivery in ("one", "two"):
            run(
                command,
                "exports",
                "out",
                "--delivery",
                delivery,
                *SAMPLE_PERIOD_ARGS,
                *LOCATION_OVERRIDE_ARGS,
            )
        panel = StoredPanel(spark, str(tmp_path / "out"), PanelConfig(last_year=2030))
        panel = panel.read().toArrow().to_pandas().drop_duplicates()
    else:
        run(command, "exports", "out", *SAMPLE_PERIOD_ARGS, *LOCATION_OVERRIDE_ARGS)
        panel = pd.read_parquet(tmp_path / "out" / "panel")
    assert (
        len(panel) == len(DAYS)
        and set(panel.ret) == {0.01}
        and set(panel.turnover) == {0.4}
    )
    assert all(
        panel[column].dropna().tolist() == [name] * 100
        for name, column in column_mapping.items()
    )


def test_missing_required_column_exits_with_clear_error(run, tmp_path, capsys):
    (tmp_path / "exports" / "announcements.csv").write_text("Stkcd,Accper\n")
    with pytest.raises(SystemExit, match="1"):
        run("build", "exports", "out", *LOCATION_OVERRIDE_ARGS)
    assert "announcements lacks the required columns annodt" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
