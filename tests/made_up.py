"""Inputs that are made up for the tests, including deliberately corrupted downloads."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.csv as csv
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from factorloom import MarketData
from factorloom.sources.schemas import (
    AMOUNT_TABLES,
    ANNOUNCEMENTS,
    BALANCE_SHEETS,
    DAILY_TRADES,
    DOWNLOADS,
    MARKET_CALENDAR,
    PANEL_INPUTS,
    Table,
)

RowsByTable = Mapping[Table, list[dict]]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_vendor_table(table: Table, rows: list[dict]) -> pa.Table:
    """Convert rows with internal column names to the vendor schema; ``seq`` defaults to row index."""
    records = [{"seq": i, "report_type": "A", **row} for i, row in enumerate(rows)]
    schema = pa.schema({field.name: _ARROW_TYPES[field.type] for field in table.fields})
    return pa.Table.from_pylist(records, schema).rename_columns(
        [f.source for f in table.fields]
    )


def make_market_data(spark: SparkSession, rows: RowsByTable) -> MarketData:
    def load_table(table: Table) -> DataFrame:
        vendor_table = make_vendor_table(table, rows.get(table, []))
        return table.readable(spark.createDataFrame(vendor_table, table.source_schema))

    return MarketData(load_table)


def write_tables(output_dir: Path, rows: RowsByTable) -> None:
    for table in (*PANEL_INPUTS, DOWNLOADS):
        pq.write_table(
            make_vendor_table(table, rows.get(table, [])),
            output_dir / f"{table.name}.parquet",
        )


def write_exports(output_dir: Path, rows: RowsByTable) -> None:
    """Write rows in vendor export format: no ``seq``, capitalized headers, nested trade files."""
    for table in PANEL_INPUTS:
        export = make_vendor_table(table, rows.get(table, []))
        export = export.select([name for name in export.column_names if name != "seq"])
        export = export.rename_columns(
            [name.capitalize() for name in export.column_names]
        )
        if table != DAILY_TRADES:
            output_dir.mkdir(exist_ok=True)
            csv.write_csv(export, output_dir / f"{table.name}.csv")
            continue
        (output_dir / table.name / "a" / "b").mkdir(parents=True)
        pq.write_table(export[:100], output_dir / table.name / "first.pq")
        pq.write_table(export[100:], output_dir / table.name / "a" / "b" / "rest.pq")


def weekdays(start_date: str, end_date: str) -> list[date]:
    return list(pd.bdate_range(start_date, end_date).date)


def calendar(days: list[date]) -> list[dict]:
    return [{"market_type": 1, "day": day, "state": "O"} for day in days]


def make_trade(stock_id: int, day: date, **overrides: object) -> dict:
    defaults = dict(
        close=4.0, traded_value=20.0, float_cap_k=0.1, total_cap_k=0.2, ret=0.01
    )
    received_at = datetime.combine(day, time(18))
    return {
        "stock_id": stock_id,
        "trade_date": day,
        "received_at": received_at,
        **defaults,
        **overrides,
    }


def make_reports(*rows: dict) -> dict[Table, list[dict]]:
    """Build announcement and statement rows from each input row, defaulting required amounts."""
    required_cols = [
        "total_assets",
        "total_liabilities",
        "net_profit",
        "cash_begin",
        "cash_end",
    ]
    records = [
        {"stock_id": 1, **dict.fromkeys(required_cols, 1.0), **row} for row in rows
    ]
    return {table: records for table in (ANNOUNCEMENTS, *AMOUNT_TABLES)}


def make_edge_case_market(seed: int = 7) -> RowsByTable:
    """Generate a small market dataset with frequent edge cases and data quality issues."""
    rng = random.Random(seed)
    days = weekdays("2004-12-20", "2025-01-10")
    trade_dates = [
        day for day in days if day.year in (2004, 2006, 2007, 2022, 2023, 2024, 2025)
    ]
    return {
        **_make_edge_case_reports(rng, stocks=range(1, 18)),
        MARKET_CALENDAR: _make_edge_case_calendar(rng, days),
        DAILY_TRADES: _make_edge_case_trades(rng, range(2, 20), trade_dates),
        DOWNLOADS: [
            {
                "file_id": i,
                "file_name": f"下载 ({i}).csv",
                "dataset": dataset,
                "csv_text": text,
            }
            for i, (dataset, text) in enumerate(_DOWNLOADS, start=1)
        ],
    }


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float
) -> float | None:
    return rng.choice([None, math.nan, 0.0]) if rng.random() < probability else value


def _make_edge_case_calendar(rng: random.Random, days: list[date]) -> list[dict]:
    states = ["O"] * 8 + ["C", "o", None]
    return [
        {
            "market_type": market,
            "day": day,
            "state": "O" if market == 2 else rng.choice(states),
        }
        for day in days
        for market in (1, 2, 4, 4)
    ]


def _make_edge_case_reports(
    rng: random.Random, stocks: range
) -> dict[Table, list[dict]]:
    quarter_ends = pd.date_range("2003", "2025", freq="QE").date
    quarters = [day for day in quarter_ends if not 2008 < day.year < 2021]
    rows: dict[Table, list[dict]] = {
        table: [] for table in (ANNOUNCEMENTS, *AMOUNT_TABLES)
    }
    for stock in stocks:
        # Some companies almost never file a complete report, and some use off-quarter period ends.
        corruption_rate = 0.5 if stock % 4 == 0 else 0.1
        irregular_periods = (
            [date(2021 + stock % 2, 5, 31), date(2005, 1, 1)] if stock % 6 == 0 else []
        )
        for period in quarters[rng.randrange(12) :] + irregular_periods:
            key = {"stock_id": stock, "period_end": period}
            for _ in range(rng.choices([0, 1, 2], [1, 16, 2])[0]):
                delay = rng.choice(
                    [25, 26, 30, 30, 40, 55, 55, 117, 121, 122, 250, 700, -400]
                )
                day = period + timedelta(days=delay) if rng.random() < 0.85 else None
                rows[ANNOUNCEMENTS].append({**key, "reported_date": day})
            for table in AMOUNT_TABLES:
                is_hot_key = table == BALANCE_SHEETS and (stock, period) == (
                    3,
                    date(2022, 6, 30),
                )
                for _ in range(
                    300 if is_hot_key else rng.choices([0, 1, 2, 3], [1, 16, 2, 1])[0]
                ):
                    rows[table].append(
                        {**key, **_make_edge_case_amounts(rng, table, corruption_rate)}
                    )
    for table_rows in rows.values():
        rng.shuffle(table_rows)
    return rows


def _make_edge_case_amounts(
    rng: random.Random, table: Table, corruption_rate: float
) -> dict:
    row = {
        name: _maybe_corrupt(rng, rng.randint(-300, 1000) * 1e4, corruption_rate)
        for name in table.amounts
    }
    if table == BALANCE_SHEETS and rng.random() < 0.1:
        row["minority_interest"] = row["total_equity"]
    notice_dates = [
        None,
        "",
        "--",
        "2006-02-30",
        "2024-01-31,2022-10-31",
        " 2005-01-01,2007-04-30",
    ]
    return row | {
        "report_type": rng.choices("ABa", [20, 1, 1])[0],
        "correction_flag": rng.choice([0, 0, 1, None]),
        "notice_dates": rng.choice(notice_dates),
    }


def _make_edge_case_trades(
    rng: random.Random, stocks: range, days: list[date]
) -> list[dict]:
    rows = []
    for day in days:
        market_ret = rng.gauss(0, 0.01)
        sector_rets = [rng.gauss(0, 0.015) for _ in range(3)]
        all_returns_missing = rng.random() < 0.01
        for stock in stocks:
            is_suspended = (day.year * 12 + day.month + stock) % 17 == 0
            if is_suspended or rng.random() < 0.04 or (day.year < 2008 and stock > 9):
                continue
            # Stock 2 is a hot key (polled all day, a third of the rows); stock 5 has a constant return.
            for version in range(7 if stock == 2 else rng.choices([1, 2], [30, 1])[0]):
                ret = (
                    0.01
                    if stock == 5
                    else market_ret + sector_rets[stock % 3] + rng.gauss(0, 0.015)
                )
                ret = -1.0 if rng.random() < 5e-4 else ret
                market_cap = 1e4 * (stock + rng.random())
                row = make_trade(
                    stock,
                    day,
                    close=_maybe_corrupt(rng, rng.uniform(2, 50), 0.02),
                    traded_value=_maybe_corrupt(rng, rng.uniform(1e5, 1e7), 0.02),
                    float_cap_k=_maybe_corrupt(rng, market_cap / 2, 0.02),
                    total_cap_k=_maybe_corrupt(rng, market_cap, 0.02),
                    ret=None if all_returns_missing else _maybe_corrupt(rng, ret, 0.02),
                    market_type=rng.choice([1, 1, 4, 16, 8, None]),
                    trade_status=rng.choice([1, 2, None]),
                )
                arrival_delay = rng.choices([0, 3, 500], [200, 2, 1])[0]
                row["received_at"] += timedelta(days=arrival_delay, hours=version)
                rows += [row] * rng.choices([1, 2], [40, 1])[0]
    rng.shuffle(rows)
    return rows


_LONG_REMARK = 'ab, "" ' * 9_000
_DOWNLOADS = [
    ("income", ""),
    ("income", "Stkcd,Accper,Typrep,B002000000\r\n"),
    (
        "income",
        '\ufeff"B002000000","ShortName","Typrep","Accper","Stkcd"\r\n'
        "单位,单位,单位,单位,单位\r\n"
        '"1.5E+07","Fir, ""N""","A","2022-06-30 00:00:00","000003"\r\n'
        "\r\n"
        ",Oak,A,2022/09/30,000003,surplus\r\n"
        '"1,000",Oak,A,2022-12-31,000003\r\n'
        "1e999,Oak,A,2022-12-31,000003\r\n"
        " 7,Oak,A,2022-12-31,000003\r\n"
        "5d,Oak,A,2022-12-31,000003\r\n"
        "-.5,Oak,,2022-12-31,000003\r\n"
        "+3.,Oak,a,2030-12-31,999999999999999999\r\n"
        "3,Oak,A,2022-12-31,9999999999999999999\r\n"
        "3,Oak,A,2022-06-31,000003\r\n"
        "3,Oak,A,2022-06/30,000003\r\n"
        "3,Oak,A,2022-6-30,000003\r\n"
        "3,Oak,A,2022-06-30,０３\r\n"
        "3,Oak",
    ),
    ("income", "Stkcd,Accper,Typrep\n000003,2022-06-30,A\n000003,2022-06-30,A\n"),
    ("income", "stkcd,Accper,Typrep,B002000000\n000004,2022-06-30,A,1\n"),
    ("income", "\nStkcd,Accper\n000004,2022-06-30\n"),
    ("Income", "Stkcd,Accper\n000004,2022-06-30\n"),
    (
        "announcements",
        f'Remark,Annodt,Stkcd,Accper\n"{_LONG_REMARK}",soon,000001,2020-03-31\n'
        ",,000001,2020-03-31\n,2020/04/28,000001,2020-03-31\n,2020-04-28,,2020-03-31\n",
    ),
    (
        "announcements",
        "Stkcd,Accper,Annodt\n1,2020-03-31,2020-04-01\n2,2020-03-31,2020-04-02 x\n",
    ),
]
