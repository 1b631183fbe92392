"""Data quality checks for input rows that the job would silently drop, fill, average or accept."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numeric import positive_or_null, zero_to_null
from factorloom.operators.reshape import union_all
from factorloom.plans.calendar import with_open_flag
from factorloom.plans.flow import PanelFlow
from factorloom.plans.statements import filter_consolidated
from factorloom.sources.schemas import (
    ANNOUNCEMENTS,
    BALANCE_SHEETS,
    DAILY_TRADES,
    REPORT_KEY,
    STOCK_DAY_KEY,
    Table,
)
from factorloom.sources.scratch import broadcast_if_small
from factorloom.sources.sinks import create_table

# Maximum allowed difference between assets and liabilities plus equity, in currency units.
BALANCE_TOLERANCE = 1.0


@dataclass(frozen=True)
class Check:
    """Validation rules for a table's ``rows``. Each rule is a failure flag or a failed-row count."""

    table: Table
    rows: DataFrame
    rules: Mapping[str, Column]

    def failures(self) -> DataFrame:
        """Return one row per failing record and rule, with the record serialized as JSON."""
        rule_results = [
            F.struct(
                F.lit(rule).alias("rule"), rule_expr.cast("bigint").alias("n_rows")
            )
            for rule, rule_expr in self.rules.items()
        ]
        failed_rows = self.rows.select("*", F.inline(F.array(*rule_results))).filter(
            F.col("n_rows") > 0
        )
        record = F.to_json(F.struct(*self.table.columns), {"ignoreNullFields": "false"})
        return failed_rows.select(
            F.lit(self.table.name).alias("table_name"),
            "rule",
            "n_rows",
            record.alias("record"),
        )


def validate(flow: PanelFlow, output: str) -> DataFrame:
    """Write the failing rows to ``<output>/failures`` and return the counts per rule."""
    inputs = {
        DAILY_TRADES: flow.data[DAILY_TRADES],
        ANNOUNCEMENTS: flow.data[ANNOUNCEMENTS],
        BALANCE_SHEETS: filter_consolidated(flow.data[BALANCE_SHEETS]),
    }
    checks = [
        _check_trade_values(inputs[DAILY_TRADES], flow.calendar),
        _check_trade_duplicates(inputs[DAILY_TRADES]),
        _check_announcements(inputs[ANNOUNCEMENTS]),
        _check_balance_sheets(inputs[BALANCE_SHEETS], flow.announced),
    ]
    failures = create_table(
        union_all(check.failures() for check in checks), f"{output}/failures"
    )
    failure_counts = failures.groupBy("rule").agg(F.sum("n_rows").alias("n_failed"))

    checked_counts = []
    for table, df in inputs.items():
        rule_names = F.lit(
            [rule for check in checks if check.table == table for rule in check.rules]
        )
        row_count = df.agg(F.count("*").alias("n_checked"))
        checked_counts.append(
            row_count.select(F.explode(rule_names).alias("rule"), "n_checked")
        )
    return (
        union_all(checked_counts)
        .join(failure_counts, "rule", "left")
        .fillna(0, subset=["n_failed"])
    )


def _check_trade_values(trades: DataFrame, calendar: DataFrame) -> Check:
    has_invalid_price = (
        positive_or_null(F.col("close")).isNull()
        | positive_or_null(F.col("total_cap_k")).isNull()
    )
    rules = {
        "trade_closed_day": ~F.col("is_open"),
        "trade_bad_price": has_invalid_price,
        "trade_no_return": F.isnull("ret"),
    }
    return Check(DAILY_TRADES, with_open_flag(trades, calendar), rules)


def _check_trade_duplicates(trades: DataFrame) -> Check:
    """Flag every row of a stock-day as a duplicate except one copy of its latest version."""
    duplicate_keys = broadcast_if_small(
        trades.groupBy(*STOCK_DAY_KEY)
        .agg(F.count("*").alias("n"), F.max("received_at").alias("newest"))
        .filter(F.col("n") > 1)
    )
    versions = (
        trades.join(duplicate_keys, STOCK_DAY_KEY)
        .groupBy(*DAILY_TRADES.columns, "newest")
        .agg(F.count("*").alias("copies"))
    )
    duplicate_count = F.col("copies") - (F.col("received_at") == F.col("newest")).cast(
        "int"
    )
    return Check(DAILY_TRADES, versions, {"trade_repeated": duplicate_count})


def _check_announcements(announcements: DataFrame) -> Check:
    first_per_report = announcements.groupBy(*REPORT_KEY).agg(F.min("seq").alias("seq"))
    flagged = announcements.join(
        first_per_report.select("seq", F.lit(True).alias("counts")), "seq", "left"
    )
    rules = {
        "announcement_repeated": F.isnull("counts"),
        "announcement_undated": F.isnull("reported_date"),
        "announcement_early": F.col("reported_date") < F.col("period_end"),
    }
    return Check(ANNOUNCEMENTS, flagged, rules)


def _check_balance_sheets(balance_sheets: DataFrame, announcements: DataFrame) -> Check:
    announced_keys = announcements.select(*REPORT_KEY, F.lit(True).alias("announced"))
    assets = F.col("total_assets")
    liabilities = F.col("total_liabilities")
    imbalance = F.abs(assets - (liabilities + F.col("total_equity")))
    rules = {
        "balance_no_total": zero_to_null(assets).isNull()
        | zero_to_null(liabilities).isNull(),
        "balance_unbalanced": imbalance > BALANCE_TOLERANCE,
        "balance_unannounced": F.isnull("announced"),
    }
    return Check(
        BALANCE_SHEETS, balance_sheets.join(announced_keys, REPORT_KEY, "left"), rules
    )
