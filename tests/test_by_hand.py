"""Tests for research queries and data quality checks on small datasets with hand-computed results."""

import math
from datetime import date

import pytest
from pytest import approx

from factorloom import PanelConfig
from factorloom.operators.groups import WholeGroups
from factorloom.plans import statements, trades
from factorloom.plans.announcements import build_validity_intervals
from factorloom.quality import filings, reports
from factorloom.research import factors, market, monthly, portfolios, pricing
from factorloom.research.flow import ResearchFlow
from factorloom.sources.schemas import (
    ANNOUNCEMENTS,
    DAILY_TRADES,
    INCOME_STATEMENTS,
    MARKET_CALENDAR,
)
from factorloom.sources.scratch import create_local_dataframe
from tests import made_up
from tests.made_up import make_trade

DAYS = made_up.weekdays("2020-01-01", "2020-12-31")
JANUARY, FEBRUARY, MARCH, APRIL = (date(2020, month, 1) for month in range(1, 5))
Q4 = date(2019, 12, 31)
Q1 = date(2020, 3, 31)
Q2 = date(2020, 6, 30)
Q3 = date(2020, 9, 30)
VALUES_SCHEMA = """stock_id bigint, month_start date, characteristic string,
    raw_value double, size double, next_ret double"""


@pytest.fixture
def flow_of(spark):
    def build_flow(trade_rows=(), tables=None, **config_kwargs):
        input_tables = {
            MARKET_CALENDAR: made_up.calendar(DAYS),
            DAILY_TRADES: list(trade_rows),
            **(tables or {}),
        }
        return ResearchFlow(
            made_up.make_market_data(spark, input_tables), PanelConfig(**config_kwargs)
        )

    return build_flow


def assert_rows(df, expected):
    rows = df.orderBy(*df.columns).collect()
    assert [list(row) for row in rows] == [approx(list(row)) for row in expected]


def announced(period_end, reported_date, **overrides):
    return {
        "stock_id": 1,
        "period_end": period_end,
        "reported_date": reported_date,
        **overrides,
    }


def test_rolling_liquidity_requires_minimum_observations(flow_of):
    # Turnover is 0.1 for the first 100 days, then 0.4; daily illiquidity starts at 0.01 / 0.00002.
    rows = [
        make_trade(1, day, traded_value=20.0 if i < 100 else 80.0)
        for i, day in enumerate(DAYS[:121])
    ]
    result = (
        flow_of(rows, corrected=True).rolling_values.orderBy("trade_date").collect()
    )
    assert (result[14].illiquidity, result[15].illiquidity) == (None, approx(500))
    assert (result[119].turnover, result[119].abnormal_turnover) == (None, None)
    assert (result[120].turnover, result[120].abnormal_turnover) == approx(
        (0.15, 0.4 / 0.15)
    )


def test_trailing_profit_does_not_impute_missing_quarters(spark):
    profits = [
        (date(2019, 3, 31), 10),
        (Q4, 100),
        (Q1, 99),
        (Q1, 25),
        (Q2, 0),
        (Q3, 70),
    ]
    rows = [
        {"stock_id": 1, "period_end": day, "net_profit": value}
        for day, value in profits
    ]
    income_df = made_up.make_market_data(spark, {INCOME_STATEMENTS: rows})[
        INCOME_STATEMENTS
    ]
    assert_rows(
        statements.compute_trailing_profits(income_df).drop("stock_id"),
        [
            (date(2019, 3, 31), 10, 10, None),
            (Q4, 100, None, 100),
            (Q1, 25, 25, 115),
            (Q2, None, None, None),
            (Q3, 70, None, None),
        ],
    )


def test_suspension_counts_trading_days_between_trades(flow_of):
    flow = flow_of(make_trade(1, date(2020, 1, day)) for day in (2, 2, 8, 9))
    assert_rows(
        trades.find_suspensions(flow.stock_days, flow.calendar),
        [(1, date(2020, 1, 3), date(2020, 1, 7), 3, date(2020, 1, 8))],
    )


def test_superseded_report_has_no_validity_interval(flow_of):
    # The Friday and Saturday reports both take effect on Monday; the third falls back to its filing deadline.
    rows = [
        announced(Q4, date(2020, 4, 24)),
        announced(Q1, date(2020, 4, 25)),
        announced(Q2, None),
    ]
    flow = flow_of(tables={ANNOUNCEMENTS: rows})
    assert_rows(
        build_validity_intervals(flow.announced, flow.calendar).drop(
            "stock_id", "announce_date"
        ),
        [(Q1, date(2020, 4, 27), date(2020, 9, 1)), (Q2, date(2020, 9, 1), None)],
    )


def test_monthly_returns_compound_without_filling_missing_months(flow_of):
    flow = flow_of(
        [
            make_trade(1, date(2020, 1, 30), ret=0.1),
            make_trade(1, date(2020, 1, 30), ret=0.3),
            make_trade(
                1, date(2020, 1, 31), ret=-0.5, float_cap_k=3.0, traded_value=0.0
            ),
            make_trade(1, date(2020, 2, 3), ret=-1.0),
            make_trade(1, date(2020, 2, 4), ret=None, float_cap_k=None),
            make_trade(1, date(2020, 4, 1), ret=0.02),
        ]
    )
    assert_rows(
        monthly.compound_monthly_returns(flow.stock_days),
        [(1, JANUARY, 2, -0.4), (1, FEBRUARY, 1, -1), (1, APRIL, 1, 0.02)],
    )
    assert_rows(
        flow.month_ends.select("month_start", "size", "illiquidity", "next_ret"),
        [
            (JANUARY, 3_000, None, -1),
            (FEBRUARY, None, None, None),
            (APRIL, 100, 1_000, None),
        ],
    )


def test_market_return_is_weighted_by_lagged_market_cap(flow_of):
    rows = [(1, 0, 0.1, 1.0), (2, 0, 0.3, 3.0), (1, 1, 0.2, 0.0), (2, 1, -0.2, 9.0)]
    rows += [(1, 2, 0.5, 50.0), (2, 2, 0.0, 9.0)]
    flow = flow_of(
        make_trade(stock, DAYS[i], ret=ret, float_cap_k=cap)
        for stock, i, ret, cap in rows
    )
    assert_rows(
        flow.market,
        [(DAYS[0], 2, 0.2, None), (DAYS[1], 2, 0, -0.1), (DAYS[2], 2, 0.25, 0.05)],
    )


def test_universe_eligibility_at_thresholds(flow_of):
    days_by_stock = {stock: DAYS[-120:] for stock in range(1, 10)}
    days_by_stock |= {10: DAYS[-125:-5], 11: DAYS[-126:-6], 12: DAYS[-119:]}
    flow = flow_of(
        make_trade(stock, day) for stock, days in days_by_stock.items() for day in days
    )
    # All sizes tie, so the three lowest IDs among the ten eligible stocks are excluded.
    assert_rows(
        flow.universe.filter("month(month_start) = 12").drop("month_start", "size"),
        [
            *((stock, 20, 120, stock, stock > 3) for stock in range(1, 10)),
            (10, 15, 120, 10, True),
            (11, 14, 120, None, False),
            (12, 20, 119, None, False),
        ],
    )


def test_double_sort_and_factor_returns_with_ties_at_breakpoints(spark):
    signals = [-1, 2, 2, 2, 5, 8, 8, 8, 9, -3, None]
    rows = [
        (stock, JANUARY, 1 if stock <= 6 else 2, s)
        for stock, s in enumerate(signals, 1)
    ]
    stocks_df = create_local_dataframe(
        spark, rows, "stock_id bigint, month_start date, size double, ep double"
    )
    members_df = factors.double_sort(stocks_df, WholeGroups(), "ep")
    expected_groups = [
        "low",
        "low",
        "middle",
        "middle",
        "middle",
        "middle",
        "high",
        "high",
        "high",
        "low",
    ]
    assert_rows(
        members_df.select("stock_id", "size_group", "signal_group"),
        [
            (stock, "small" if stock <= 5 else "big", group)
            for stock, group in enumerate(expected_groups, 1)
        ],
    )

    # Small: low 0.015, middle 0.04. Big: low 0.1, middle 0.06, high 0.08. Only February returns are used.
    day = date(2020, 2, 3)
    return_rows = [
        (stock, d, stock / 100)
        for stock in range(1, 12)
        for d in (DAYS[5], day, DAYS[50])
    ]
    returns_df = create_local_dataframe(
        spark, return_rows, "stock_id bigint, trade_date date, ret double"
    )
    portfolio_returns_df = factors.portfolio_returns(members_df, returns_df)
    smb = 0.0275 - (0.1 + 0.06 + 0.08) / 3
    assert_rows(
        factors.size_value_factors(portfolio_returns_df),
        [(day, 10, 0.89 / 14, smb, 0.08 - 0.0575)],
    )
    assert_rows(
        factors.turnover_factor(portfolio_returns_df), [(day, 0.0575, 0.08, -0.0225)]
    )


def test_quintile_returns_and_transitions(spark):
    rows = [(s, JANUARY, "ep", 1, s, None if s == 1 else s / 10) for s in range(1, 7)]
    rows += [(s, FEBRUARY, "ep", -s, 1, None) for s in range(1, 6)]
    rows += [(s, MARCH, "ep", s, 1, None) for s in range(1, 5)]
    members_df = portfolios.assign_quintiles(
        create_local_dataframe(spark, rows, VALUES_SCHEMA), WholeGroups()
    )
    returns_df = portfolios.quintile_returns(members_df).filter(
        "month(month_start) != 2"
    )
    assert_rows(
        returns_df.drop("month_start", "characteristic"),
        [
            (1, 1, 0, None, None),
            *((q, 1, 1, q / 10, q / 10) for q in (2, 3, 4)),
            (5, 2, 2, 0.55, 6.1 / 11),
        ],
    )
    transitions_df = portfolios.compute_quintile_transitions(
        members_df, date(2024, 12, 31)
    ).filter("from_quintile IN (1, 5)")
    assert_rows(
        transitions_df.drop("characteristic"),
        [(1, 0, 1, 0.5), (1, 5, 1, 0.5), (5, 0, 2, 2 / 3), (5, 1, 1, 1 / 3)],
    )


def test_premium_standard_error_uses_calendar_month_lags(spark):
    slopes = {JANUARY: 1, FEBRUARY: 2, APRIL: 6}
    rows = [
        (month, "ep", z, z * slope)
        for month, slope in slopes.items()
        for z in (-1, 0, 1)
    ]
    rows += [(MARCH, "ep", z, z) for z in (-1, 1)]
    schema = "month_start date, characteristic string, z_score double, next_ret double"
    # Demeaned slopes -2, -1 and 3 give a Newey-West sum of 14 + 1.6 * 2 + 1.2 * -3 + 0.8 * -6.
    std_err = math.sqrt(8.8) / 3
    assert_rows(
        pricing.estimate_premia(create_local_dataframe(spark, rows, schema)),
        [("ep", 3, 3, std_err, 3 / std_err)],
    )


def test_beta_requires_120_prior_return_pairs(flow_of):
    # The market return is the mean of x and 3x. The first day has no lagged weights.
    rows = [
        make_trade(s, day, ret=s * (i % 5) / 100)
        for s in (1, 3)
        for i, day in enumerate(DAYS[:122])
    ]
    flow = flow_of(rows)
    betas_df = market.rolling_betas(flow.returns, flow.market, flow.config.long_frame)
    assert_rows(
        betas_df.filter("n_pairs >= 119").drop("trade_date"),
        [(1, 119, None), (1, 120, 0.5), (3, 119, None), (3, 120, 1.5)],
    )


def test_event_window_skips_missing_days(flow_of):
    # Stock 1 beats the market by 0.01 a day and has no trades on days 0 and 1 of its first event.
    rows = [make_trade(2, day, ret=0.0) for day in DAYS[:100]]
    rows += [make_trade(1, day, ret=0.02) for day in DAYS[:30] + DAYS[32:100]]
    events = [announced(Q4, DAYS[29]), announced(Q1, DAYS[94]), announced(Q2, None)]
    assert_rows(
        flow_of(rows, {ANNOUNCEMENTS: events}).event_returns,
        [
            (1, Q4, DAYS[30], 39, 0.2, None, 0.19),
            (1, Q1, DAYS[95], 25, 0.2, 0.01, 0.04),
        ],
    )


def test_report_outcomes_staleness_and_imputation_counts(flow_of):
    cases = [
        (announced(date(2003, 12, 31), date(2004, 4, 1)), "out_of_sample"),
        (
            announced(date(2004, 3, 31), date(2004, 4, 2), total_assets=0.0),
            "missing_amounts",
        ),
        (announced(date(2004, 6, 30), date(2004, 8, 1)), "warm_up"),
        (announced(date(2019, 3, 31), date(2020, 3, 6)), "same_effective_date"),
        (announced(date(2019, 6, 30), date(2020, 1, 6)), "out_of_order"),
        (announced(date(2019, 9, 30), date(2020, 3, 7)), "same_announce_date"),
        (announced(Q4, date(2020, 3, 7)), "year_mismatch"),
        (announced(Q1, date(2020, 4, 9)), "visible"),
        (announced(Q2, date(2020, 8, 3), total_assets=None), "no_trade"),
        (announced(Q3, date(2021, 1, 1)), "no_effective_date"),
    ]
    rows = [make_trade(1, date(2020, 4, day)) for day in (9, 10, 30)]
    flow = flow_of(rows, made_up.make_reports(*(report for report, _ in cases)))
    assert_rows(
        reports.classify_report_outcomes(flow),
        [(1, row["period_end"], outcome) for row, outcome in cases],
    )
    assert_rows(
        reports.summarize_staleness(flow.report_values), [(APRIL, 3, 1, 0, 20, 30)]
    )
    counts_df = reports.count_imputations(flow.assembled, flow.imputed)
    assert_rows(
        counts_df.filter(
            "measure IN ('total_assets', 'total_equity') AND year != 2019"
        ),
        [
            (2004, "total_assets", 2, 1, 0, 1, 0),
            (2004, "total_equity", 2, 1, 1, 0, 0),
            (2020, "total_assets", 3, 0, 0, 2, 1),
            (2020, "total_equity", 3, 0, 3, 0, 0),
        ],
    )


def test_filing_delays(flow_of):
    dates = [date(2020, 3, 30), date(2020, 4, 30), date(2020, 5, 10), None]
    flow = flow_of(
        tables={
            ANNOUNCEMENTS: [announced(Q1, d, stock_id=i) for i, d in enumerate(dates)]
        }
    )
    assert_rows(
        filings.summarize_filing_delays(flow.announced), [(Q1, 4, 1, 1, 30, 38, 40)]
    )


def test_correction_within_four_months_of_period_end_counts_as_quick(spark):
    notices = [
        (1, "2021-01-01,2020-07-31"),
        (1, "2020-08-01"),
        (1, "2020-02-30"),
        (0, "2020-04-01"),
    ]
    rows = [
        announced(Q1, None, correction_flag=flag, notice_dates=text)
        for flag, text in notices
    ]
    lags_df = filings.summarize_correction_lags(
        made_up.make_market_data(spark, {INCOME_STATEMENTS: rows})
    )
    assert_rows(lags_df, [("income_statements", 2020, 4, 3, 1, 1, 0.25)])
