"""Formulas for the stock characteristics.

Each function returns named expressions for ``DataFrame.withColumns``. Amounts are used as reported:
flow items are year-to-date and nothing is annualized.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factorloom.functions.numeric import safe_divide

# Source market caps are in thousands; price impact is quoted per million of traded value.
MARKET_CAP_UNIT = 1_000
PRICE_IMPACT_UNIT = 1_000_000


def _period_change(col_name: str) -> Column:
    return col(col_name) - col(f"{col_name}_lag1")


def _net_cash_flow() -> Column:
    return col("cash_end") - col("cash_begin")


def total_market_cap() -> Column:
    """Return the total market capitalization, in currency units."""
    return col("total_cap_k") * MARKET_CAP_UNIT


def size() -> Column:
    """Return the market capitalization of tradable shares, in currency units."""
    return col("float_cap_k") * MARKET_CAP_UNIT


def accrual_terms() -> dict[str, Column]:
    """Return accruals (the non-cash part of earnings) and their components."""
    current_debt = col("debt_due_1y") + col("notes_payable")
    lagged_debt = col("debt_due_1y_lag1") + col("notes_payable_lag1")
    terms = {
        "delta_ca": _period_change("current_assets"),
        "delta_cash": _net_cash_flow(),
        "delta_cl": _period_change("current_liabilities"),
        "delta_std": current_debt - lagged_debt,
        "delta_tp": _period_change("taxes_payable"),
        "dep_amort": col("depreciation") + col("amortization"),
    }
    asset_growth = terms["delta_ca"] - terms["delta_cash"]
    liability_growth = terms["delta_cl"] - terms["delta_std"] - terms["delta_tp"]
    accrual = asset_growth - liability_growth - terms["dep_amort"]
    scaled_accrual = safe_divide(
        2 * accrual, col("total_assets_lag4") + col("total_assets")
    )
    return {**terms, "accrual": accrual, "accrual_component": scaled_accrual}


def operating_terms() -> dict[str, Column]:
    """Return operating assets and liabilities, and net operating assets scaled by lagged assets."""
    total = col("total_assets")
    assets = total - col("monetary_funds") - col("trading_assets")
    liabilities = (
        total - col("short_term_debt") - col("long_term_debt") - col("total_equity")
    )
    return {
        "operating_assets": assets,
        "operating_liabilities": liabilities,
        "noa": safe_divide(assets - liabilities, col("total_assets_lag1")),
    }


def earnings_terms() -> dict[str, Column]:
    """Return ROE (excluding minority interest), its inputs, and year-over-year asset growth."""
    profit = col("net_profit") - col("nonrecurring")
    equity = col("total_equity") - col("minority_interest")
    return {
        "recurring_profit": profit,
        "book_equity": equity,
        "roe": safe_divide(profit, equity),
        "investment": safe_divide(col("total_assets"), col("total_assets_lag4")) - 1,
    }


def valuation_terms() -> dict[str, Column]:
    """Return size and the ratios of earnings, book equity and net cash flow to total market cap."""
    market_cap = total_market_cap()
    return {
        "size": size(),
        "ep": safe_divide(col("recurring_profit"), market_cap),
        "bm": safe_divide(col("book_equity"), market_cap),
        "cp": safe_divide(_net_cash_flow(), market_cap),
    }


def price_impact() -> Column:
    """Compute the absolute return per million of traded value."""
    return safe_divide(F.abs("ret"), col("traded_value") / PRICE_IMPACT_UNIT)


def turnover_rate() -> Column:
    """Compute traded value as a fraction of total market cap."""
    return safe_divide(col("traded_value"), total_market_cap())


def single_day_liquidity() -> dict[str, Column]:
    """Return the default mode's liquidity measures: daily price impact and traded value per share."""
    shares = safe_divide(total_market_cap(), col("close"))
    return {
        "illiquidity": price_impact(),
        "turnover": safe_divide(col("traded_value"), shares),
    }
