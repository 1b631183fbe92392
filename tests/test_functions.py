"""Tests for column expressions against hand-computed values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from factorloom.functions import dates, formulas, numeric
from factorloom.sources.scratch import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        df = create_local_dataframe(
            spark, [(value,) for value in cases], f"given {data_type}"
        )
        results = [row[0] for row in df.select(column_fn(F.col("given"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def evaluate(spark, expressions, **values):
    df = create_local_dataframe(
        spark, [values.values()], ", ".join(f"{name} double" for name in values)
    )
    return df.withColumns(expressions).select(*expressions).first().asDict()


def test_safe_divide_returns_signed_infinity_and_never_nan(check):
    inf = math.inf
    cases = {
        (6, 3): 2,
        (1, 0): inf,
        (-1, 0): -inf,
        (1, -0.0): inf,
        (0, 0): None,
        (5, inf): 0,
    }
    cases |= {(inf, inf): None, (None, 0): None, (1, None): None}
    check(lambda pair: numeric.safe_divide(pair[0], pair[1]), "array<double>", cases)


def test_clip_preserves_nulls(check):
    cases = {None: None, -math.inf: -1, 0.5: 0.5, 7: 1}
    check(lambda value: numeric.clip(value, -1.0, 1.0), "double", cases)


def test_rounding_removes_floating_point_noise(check):
    cases = {
        0.1 + 0.2: 0.3,
        -0.1 - 0.2: -0.3,
        4e-13: 0,
        6e-13: 1e-12,
        1e300: 1e300,
        None: None,
    }
    check(lambda value: numeric.round_to_decimals(value, 12), "double", cases)


def test_filing_deadlines(check):
    cases = {
        date(2020, 3, 31): date(2020, 4, 30),
        date(2020, 6, 30): date(2020, 8, 31),
        date(2020, 9, 15): date(2020, 10, 31),
        date(2020, 12, 31): date(2021, 4, 30),
        date(2020, 5, 31): None,
    }
    check(dates.filing_deadline, "date", cases)


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(check):
    cases = {datetime(2017, 10, 15, 0, 59, 59, 999_999): datetime(2017, 10, 15, 0)}
    check(dates.hour_start, "timestamp_ntz", cases)


def test_quarterly_formulas(spark):
    expressions = (
        formulas.earnings_terms()
        | formulas.accrual_terms()
        | formulas.operating_terms()
    )
    earnings = dict(
        net_profit=12, nonrecurring=2, total_equity=60, minority_interest=10
    )
    assets = dict(total_assets=120, total_assets_lag1=110, total_assets_lag4=100)
    current = dict(
        current_assets=50, current_liabilities=30, debt_due_1y=3, notes_payable=4
    )
    lagged = {f"{name}_lag1": value for name, value in zip(current, (40, 26, 2, 3))}
    cash_flows = dict(cash_begin=8, cash_end=11, depreciation=2, amortization=1)
    funding = dict(
        monetary_funds=11, trading_assets=4, short_term_debt=10, long_term_debt=11
    )
    taxes = dict(taxes_payable=2, taxes_payable_lag1=1)
    result = evaluate(
        spark,
        expressions,
        **(earnings | assets | current | lagged | cash_flows | funding | taxes),
    )
    expected = dict(
        roe=0.2, investment=0.2, accrual=3, accrual_component=6 / 220, noa=0.6
    )
    assert {name: result[name] for name in expected} == pytest.approx(expected)


def test_daily_formulas(spark):
    expressions = formulas.valuation_terms() | formulas.single_day_liquidity()
    report = dict(recurring_profit=10, book_equity=50, cash_begin=8, cash_end=11)
    trade = dict(float_cap_k=0.1, total_cap_k=0.2, close=4, traded_value=20, ret=-0.02)
    expected = dict(
        size=100, ep=0.05, bm=0.25, cp=0.015, illiquidity=1000, turnover=0.4
    )
    assert evaluate(spark, expressions, **report, **trade) == pytest.approx(expected)
