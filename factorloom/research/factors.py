"""Daily factor returns from two-by-three sorts on size and a second characteristic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions import formulas
from factorloom.functions.numeric import compound_return, finite_or_null, weighted_mean
from factorloom.operators.dedupe import last_value_aggs
from factorloom.operators.groups import GroupStrategy
from factorloom.research.monthly import STOCK_MONTH_KEY, with_month
from factorloom.sources.schemas import STOCK_DAY_KEY

FACTORS = ["mkt", "smb", "vmg"]
# Percentage of stocks in each of the low and high groups.
TAIL_PERCENT = 30


def assign_tail_group(low_label: str, high_label: str) -> Column:
    """Label a row as the low tail, high tail or 'middle' by its ``position`` out of ``n``."""
    n = F.col("n")
    scaled_position = 100 * F.col("position")
    tail_label = F.when(scaled_position <= TAIL_PERCENT * n, low_label).when(
        scaled_position > (100 - TAIL_PERCENT) * n, high_label
    )
    return tail_label.otherwise("middle")


def double_sort(
    stocks: DataFrame, group_strategy: GroupStrategy, signal_col: str
) -> DataFrame:
    """Sort stocks into monthly groups by size and, independently, by ``signal_col``.

    Drops stocks with a null signal. Adds ``size_group`` ('small', 'big') and ``signal_group``
    ('low', 'middle', 'high').
    """
    month_key = ["month_start"]
    candidates = stocks.filter(F.isnotnull(signal_col)).select(
        *STOCK_MONTH_KEY, "size", signal_col
    )
    ranked_by_size = group_strategy.number(
        candidates, month_key, ["size", "stock_id"], "size_position"
    )
    size_group = F.when(2 * F.col("size_position") <= F.col("n"), "small").otherwise(
        "big"
    )
    signal_group = assign_tail_group("low", "high")
    return group_strategy.rank(
        ranked_by_size, month_key, signal_col, "stock_id"
    ).select(
        *candidates.columns,
        size_group.alias("size_group"),
        signal_group.alias("signal_group"),
    )


def month_end_valuations(report_values: DataFrame) -> DataFrame:
    """Return size and earnings yield on each stock's last day of the month, null if not finite."""
    valuations = {
        "size": finite_or_null(F.col("size")),
        "ep": finite_or_null(formulas.valuation_terms()["ep"]),
    }
    by_month = with_month(report_values.withColumns(valuations)).groupBy(
        *STOCK_MONTH_KEY
    )
    return by_month.agg(*last_value_aggs(list(valuations), "trade_date"))


def month_end_turnover(rolling_values: DataFrame) -> DataFrame:
    """Return abnormal turnover on each stock's last day of the month."""
    by_month = with_month(rolling_values).groupBy(*STOCK_MONTH_KEY)
    return by_month.agg(*last_value_aggs(["abnormal_turnover"], "trade_date"))


def portfolio_returns(constituents: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute daily portfolio returns in the month after formation, weighted by formation size."""
    holdings = constituents.withColumn("month_start", F.add_months("month_start", 1))
    holding_returns = with_month(returns.select(*STOCK_DAY_KEY, "ret").dropna()).join(
        holdings, STOCK_MONTH_KEY
    )
    return holding_returns.groupBy("trade_date", "size_group", "signal_group").agg(
        F.count("*").alias("n_stocks"),
        F.sum("size").alias("size"),
        weighted_mean(F.col("ret"), F.col("size")).alias("ret"),
    )


def _leg_return(group_col: str, label: str) -> Column:
    return F.avg(F.when(F.col(group_col) == label, F.col("ret")))


def size_value_factors(portfolios: DataFrame) -> DataFrame:
    """Compute market, small-minus-big and value-minus-growth returns from value-sorted portfolios."""
    return portfolios.groupBy("trade_date").agg(
        F.sum("n_stocks").alias("n_stocks"),
        weighted_mean(F.col("ret"), F.col("size")).alias("mkt"),
        (_leg_return("size_group", "small") - _leg_return("size_group", "big")).alias(
            "smb"
        ),
        (
            _leg_return("signal_group", "high") - _leg_return("signal_group", "low")
        ).alias("vmg"),
    )


def turnover_factor(portfolios: DataFrame) -> DataFrame:
    """Compute pessimistic-minus-optimistic returns from portfolios sorted on abnormal turnover."""
    low_ret = _leg_return("signal_group", "low")
    high_ret = _leg_return("signal_group", "high")
    return (
        portfolios.filter(F.col("signal_group") != "middle")
        .groupBy("trade_date")
        .agg(
            low_ret.alias("low_ret"),
            high_ret.alias("high_ret"),
            (low_ret - high_ret).alias("pmo"),
        )
    )


def compound_by_month(
    daily_factors: DataFrame, factor_names: Sequence[str]
) -> DataFrame:
    """Compound each factor's non-null daily returns into monthly returns."""
    by_month = with_month(daily_factors).groupBy("month_start")
    return by_month.agg(
        *(compound_return(F.col(name)).alias(name) for name in factor_names)
    )
