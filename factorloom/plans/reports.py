"""Compute quarterly factors and their effective dates from complete statement rows.

Variants are collapsed first, leaving one row per stock and period, so window partition sizes are
bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions import formulas
from factorloom.functions.numeric import weighted_mean
from factorloom.operators.axis import build_slot_axis, slot_lag, with_slots
from factorloom.operators.dedupe import keep_last, last_value_aggs
from factorloom.plans.calendar import with_effective_date
from factorloom.sources.schemas import AMOUNT_COLUMNS, REPORT_KEY, STOCK_KEY

# Lagged amounts used by the formulas: output column -> (source column, lag in slots).
LAGS = {
    "total_assets_lag1": ("total_assets", 1),
    "total_assets_lag4": ("total_assets", 4),
    "current_assets_lag1": ("current_assets", 1),
    "current_liabilities_lag1": ("current_liabilities", 1),
    "debt_due_1y_lag1": ("debt_due_1y", 1),
    "notes_payable_lag1": ("notes_payable", 1),
    "taxes_payable_lag1": ("taxes_payable", 1),
}
# Columns that identify a panel row's source report, and the report values to forward-fill.
REPORT_DATES = ["period_end", "announce_date", "month", "effective_date"]
FORWARD_FILL_COLUMNS = [
    "recurring_profit",
    "book_equity",
    "cash_end",
    "cash_begin",
    "roe",
    "investment",
    "accrual",
    "accrual_component",
    "noa",
]


def collapse_variants(
    imputed: DataFrame, partition_cols: Sequence[str] = tuple(STOCK_KEY)
) -> DataFrame:
    """Aggregate each period to its last variant, plus the means across variants used for lags.

    Imputation only fills forward, so the last of a report's ``n_variants`` is complete if any is.
    """
    lag_source_cols = dict.fromkeys(amount for amount, _ in LAGS.values())
    return imputed.groupBy(*partition_cols, "period_end").agg(
        *last_value_aggs(["n_variants", "announce_date", *AMOUNT_COLUMNS], "variant"),
        *(
            weighted_mean(F.col(name), F.col("weight")).alias(f"mean_{name}")
            for name in lag_source_cols
        ),
    )


def build_period_axis(periods: DataFrame) -> DataFrame:
    """Assign market-wide slots to all reported periods and to those with an announcement date."""
    return build_slot_axis(
        periods, "period_end", period_slot="n_variants", dated_slot="announce_date"
    )


def with_lags(
    periods: DataFrame,
    axis: DataFrame,
    partition_cols: Sequence[str] = tuple(STOCK_KEY),
) -> DataFrame:
    """Add the slots from ``build_period_axis`` and the lagged amounts listed in ``LAGS``."""
    lags = {
        name: slot_lag(f"mean_{amount}", partition_cols, "period_slot", offset)
        for name, (amount, offset) in LAGS.items()
    }
    return with_slots(periods, axis, "period_end").withColumns(lags)


def mark_publication_order(lagged: DataFrame) -> DataFrame:
    """Flag out-of-order and same-day publications using the default mode's rules.

    A report is ``out_of_order`` if published before ``previous_date``, the prior period's
    announcement date. Among the rest, ``counts`` is true for the latest period per stock and date.
    """
    with_previous = lagged.withColumn(
        "previous_date", slot_lag("announce_date", STOCK_KEY, "dated_slot", 1)
    )
    is_out_of_order = F.col("announce_date") < F.col("previous_date")
    flagged = with_previous.withColumn(
        "out_of_order", F.coalesce(is_out_of_order, F.lit(False))
    )
    in_order_period = F.when(~F.col("out_of_order"), F.col("period_end"))
    latest_period = F.max(in_order_period).over(
        Window.partitionBy(*STOCK_KEY, "announce_date")
    )
    return flagged.withColumn("counts", F.col("period_end").eqNullSafe(latest_period))


def with_fiscal_year_month(reports: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` in which the period ends."""
    return reports.withColumns(
        {"year": F.year("period_end"), "month": F.month("period_end")}
    )


def compute_factors(reports: DataFrame, first_year: int) -> DataFrame:
    """Compute each report's panel values for fiscal years from ``first_year`` onward."""
    terms = (
        formulas.earnings_terms()
        | formulas.accrual_terms()
        | formulas.operating_terms()
    )
    value_cols = [
        terms[name].alias(name) if name in terms else name
        for name in FORWARD_FILL_COLUMNS
    ]
    in_sample = with_fiscal_year_month(reports).filter(F.col("year") >= first_year)
    return in_sample.select(*REPORT_KEY, "announce_date", "year", "month", *value_cols)


def select_effective_reports(factors: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicate reports by stock and ``effective_date``, keeping the latest period.

    Reports with no announcement date or no subsequent trading day are dropped.
    """
    dated = with_effective_date(factors, calendar, "announce_date")
    effective = dated.filter(F.isnotnull("effective_date"))
    latest = keep_last(effective, [*STOCK_KEY, "effective_date"], "period_end")
    return latest.select(*factors.columns, "effective_date")
