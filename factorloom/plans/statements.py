"""Join and impute the five amount tables to produce complete statement rows.

A table may have multiple rows for a stock and period. Every combination of one row from each table
is kept as a *variant* of that report, numbered in export order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.dates import month_index
from factorloom.functions.numeric import zero_to_null
from factorloom.operators.axis import slot_lag
from factorloom.operators.dedupe import keep_last
from factorloom.operators.groups import GroupStrategy
from factorloom.operators.reshape import union_all
from factorloom.sources.market_data import MarketData
from factorloom.sources.schemas import (
    AMOUNT_COLUMNS,
    AMOUNT_TABLES,
    BALANCE_SHEETS,
    REPORT_KEY,
    STATEMENT_TABLES,
    STOCK_KEY,
)

CONSOLIDATED = "A"

# Amounts for which zero means missing.
NULL_IF_ZERO = ["total_assets", "total_liabilities", "net_profit"]
# Required amounts, in the order in which they are forward-filled and checked for nulls.
REQUIRED_STEPS = [
    ["total_assets"],
    ["total_liabilities"],
    ["net_profit"],
    ["cash_begin", "cash_end"],
]
REQUIRED = [name for step in REQUIRED_STEPS for name in step]
# Line items that companies omit when they are zero. Missing equity stays null.
ZERO_IF_MISSING = [
    name for name in AMOUNT_COLUMNS if name not in (*REQUIRED, "total_equity")
]

_EXPORT_ORDER_COLUMNS = [f"{table.name}_seq" for table in AMOUNT_TABLES]
_WEIGHT_COLUMNS = [f"{table.name}_weight" for table in AMOUNT_TABLES]


def filter_consolidated(statement: DataFrame) -> DataFrame:
    """Keep consolidated statement rows, excluding parent-company-only rows."""
    return statement.filter(F.col("report_type") == CONSOLIDATED)


def amount_tables(data: MarketData) -> list[DataFrame]:
    """Select the key, export sequence and amounts from the usable rows of the five tables."""
    dfs = []
    for table, seq_col in zip(AMOUNT_TABLES, _EXPORT_ORDER_COLUMNS):
        df = (
            filter_consolidated(data[table])
            if table in STATEMENT_TABLES
            else data[table]
        )
        dfs.append(df.select(*REPORT_KEY, F.col("seq").alias(seq_col), *table.amounts))
    return dfs


def longest_history(tables: Sequence[DataFrame]) -> float:
    """Return the largest per-stock variant count across all periods, using only the key columns."""
    keys = union_all(
        df.select(*REPORT_KEY, F.lit(i).alias("table")) for i, df in enumerate(tables)
    )
    row_counts = [
        F.greatest(F.count_if(F.col("table") == i), F.lit(1.0))
        for i in range(len(tables))
    ]
    variant_counts = keys.groupBy(*REPORT_KEY).agg(math.prod(row_counts).alias("n"))
    max_row = (
        variant_counts.groupBy(*STOCK_KEY)
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"))
        .first()
    )
    return max_row.n if max_row else 0


def compact_duplicates(
    tables: Sequence[DataFrame], strategy: GroupStrategy
) -> list[DataFrame]:
    """Compact rows with duplicate keys to limit join fan-out without changing any factor.

    Only balance sheet amounts are averaged over variants. For the other tables, only the last value
    and the first non-null row of each required amount matter. The runs before and after such a row
    are collapsed to one row each, weighted by run length.
    """
    return [
        (
            df
            if table == BALANCE_SHEETS
            else _collapse_runs(df, table.amounts, seq_col, weight_col, strategy)
        )
        for table, df, seq_col, weight_col in zip(
            AMOUNT_TABLES, tables, _EXPORT_ORDER_COLUMNS, _WEIGHT_COLUMNS
        )
    ]


def _collapse_runs(
    df: DataFrame,
    amount_cols: list[str],
    seq_col: str,
    weight_col: str,
    strategy: GroupStrategy,
) -> DataFrame:
    non_null_seqs = {
        c: F.when(F.isnotnull(c), F.col(seq_col)) for c in amount_cols if c in REQUIRED
    }
    first_seqs = {f"first_{name}": F.min(seq) for name, seq in non_null_seqs.items()}
    annotated = (
        strategy.attach(_nullify_zeros(df), REPORT_KEY, **first_seqs)
        if first_seqs
        else df
    )
    last_values = [
        F.max_by(name, non_null_seqs.get(name, seq_col)).alias(name)
        for name in (seq_col, *amount_cols)
    ]
    runs = annotated.groupBy(
        *REPORT_KEY, *(F.sign(F.col(seq_col) - F.col(c)) for c in first_seqs)
    )
    return runs.agg(*last_values, F.count("*").alias(weight_col)).select(
        *df.columns, weight_col
    )


def merge(tables: Sequence[DataFrame], strategy: GroupStrategy) -> DataFrame:
    """Full outer join the tables on stock and period, and number the resulting variants."""
    return _number_variants(strategy.join(tables, REPORT_KEY, "full"), strategy)


def join_statements(
    reports: DataFrame, tables: Sequence[DataFrame], strategy: GroupStrategy
) -> DataFrame:
    """Return all variants of the announced ``reports``; unmatched reports get null amounts."""
    return _number_variants(
        strategy.join([reports, *tables], REPORT_KEY, "left"), strategy
    )


def _number_variants(joined: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Add the ``variant`` number and ``weight``, the number of variants the row represents."""
    numbered = strategy.number(joined, REPORT_KEY, _EXPORT_ORDER_COLUMNS, "variant")
    one = F.lit(1.0)
    weight = math.prod(
        (F.coalesce(c, one) for c in _WEIGHT_COLUMNS if c in joined.columns), start=one
    )
    weighted = numbered.withColumns(
        {"variant": F.col("variant").cast("int"), "weight": weight}
    )
    return weighted.drop(*_EXPORT_ORDER_COLUMNS, *_WEIGHT_COLUMNS)


def count_variants(variants: DataFrame, strategy: GroupStrategy) -> DataFrame:
    """Add each report's ``n_variants``. Unlike ``variant``, it is unaffected by compaction."""
    return strategy.attach(variants, REPORT_KEY, n_variants=F.sum("weight"))


def _nullify_zeros(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {c: zero_to_null(F.col(c)) for c in NULL_IF_ZERO if c in df.columns}
    )


def impute(
    variants: DataFrame,
    strategy: GroupStrategy,
    partition_cols: Sequence[str] = tuple(STOCK_KEY),
) -> DataFrame:
    """Forward-fill required amounts within ``partition_cols`` and zero-fill optional line items.

    A row that still lacks a required amount is dropped at that step, so later steps cannot fill
    from it.
    """
    df = _nullify_zeros(variants)
    for step_cols in REQUIRED_STEPS:
        df = strategy.fill(
            df, partition_cols, ["period_end", "variant"], step_cols
        ).dropna(subset=step_cols)
    return df.fillna(0.0, subset=ZERO_IF_MISSING)


def compute_trailing_profits(income_statements: DataFrame) -> DataFrame:
    """Compute quarterly and trailing twelve-month profit from each quarter's latest YTD figure.

    No imputation is applied: a result is null if any of its inputs is missing or zero.
    """
    month = F.month("period_end")
    is_quarter_end = (month % 3 == 0) & (
        F.col("period_end") == F.last_day("period_end")
    )
    latest = keep_last(
        filter_consolidated(income_statements).filter(is_quarter_end), REPORT_KEY, "seq"
    )
    quarters = latest.select(
        *REPORT_KEY,
        month_index("period_end").alias("month_no"),
        zero_to_null(F.col("net_profit")).alias("ytd_profit"),
    )
    ytd = F.col("ytd_profit")
    ytd_lags = {
        n: slot_lag("ytd_profit", STOCK_KEY, "month_no", n) for n in (3, 6, 9, 12)
    }
    prior_year_profit = F.coalesce(
        *(F.when(month == n, ytd_lags[n]) for n in (3, 6, 9))
    )
    quarter_profit = F.when(month == 3, ytd).otherwise(ytd - ytd_lags[3])
    trailing_profit = F.when(month == 12, ytd).otherwise(
        ytd + prior_year_profit - ytd_lags[12]
    )
    return quarters.select(
        *REPORT_KEY,
        ytd,
        quarter_profit.alias("quarter_profit"),
        trailing_profit.alias("trailing_profit"),
    )
