"""Vendor table schemas and their mapping to this library's canonical column names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.sources.scratch import create_local_dataframe


@dataclass(frozen=True)
class Field:
    """A column definition. Exports may omit ``optional`` columns; ``key`` columns must be non-null."""

    source: str
    name: str
    type: str
    key: bool = False
    optional: bool = False


@dataclass(frozen=True)
class Table:
    """The name and schema of a vendor table."""

    name: str
    fields: tuple[Field, ...]

    @property
    def source_schema(self) -> str:
        """The DDL schema string, using the vendor's column names."""
        return ", ".join(f"{field.source} {field.type}" for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """The canonical column names."""
        return [field.name for field in self.fields]

    @property
    def amounts(self) -> list[str]:
        """The canonical names of the floating-point columns."""
        return [field.name for field in self.fields if field.type == "double"]

    def readable(self, df: DataFrame) -> DataFrame:
        """Rename vendor columns to their canonical names and replace NaN with null."""
        null_value = F.lit(None)
        columns = [
            (
                F.nanvl(field.source, null_value)
                if field.type == "double"
                else field.source
            )
            for field in self.fields
        ]
        return df.select(*columns).toDF(*(field.name for field in self.fields))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's canonical schema."""
        return self.readable(create_local_dataframe(spark, [], self.source_schema))


def _amount_fields(**names_by_code: str) -> tuple[Field, ...]:
    return tuple(Field(code, name, "double") for code, name in names_by_code.items())


_STOCK_ID_FIELD = Field("stkcd", "stock_id", "bigint", key=True)
_COMMON_REPORT_FIELDS = (
    Field("seq", "seq", "bigint", key=True),
    _STOCK_ID_FIELD,
    Field("accper", "period_end", "date", key=True),
)
_COMMON_STATEMENT_FIELDS = (
    *_COMMON_REPORT_FIELDS,
    Field("typrep", "report_type", "string"),
    Field("ifcorrect", "correction_flag", "int", optional=True),
    Field("declaredate", "notice_dates", "string", optional=True),
)

ANNOUNCEMENTS = Table(
    "announcements", (*_COMMON_REPORT_FIELDS, Field("annodt", "reported_date", "date"))
)

# The keyword argument names below are the vendor's codes for statement line items and trade values.
BALANCE_SHEETS = Table(
    "balance_sheets",
    _COMMON_STATEMENT_FIELDS
    + _amount_fields(
        a001101000="monetary_funds",
        a001107000="trading_assets",
        a001100000="current_assets",
        a001000000="total_assets",
        a002101000="short_term_debt",
        a002107000="notes_payable",
        a002113000="taxes_payable",
        a002125000="debt_due_1y",
        a002201000="long_term_debt",
        a002100000="current_liabilities",
        a002000000="total_liabilities",
        a003200000="minority_interest",
        a003000000="total_equity",
    ),
)
INCOME_STATEMENTS = Table(
    "income_statements",
    _COMMON_STATEMENT_FIELDS + _amount_fields(b002000000="net_profit"),
)
CASH_FLOWS = Table(
    "cash_flows",
    _COMMON_STATEMENT_FIELDS
    + _amount_fields(c005001000="cash_begin", c006000000="cash_end"),
)
CASH_FLOWS_INDIRECT = Table(
    "cash_flows_indirect",
    _COMMON_STATEMENT_FIELDS
    + _amount_fields(d000103000="depreciation", d000104000="amortization"),
)
DISCLOSED_INDICATORS = Table(
    "disclosed_indicators",
    _COMMON_REPORT_FIELDS + _amount_fields(f020101="nonrecurring"),
)
DAILY_TRADES = Table(
    "daily_trades",
    (
        _STOCK_ID_FIELD,
        Field("trddt", "trade_date", "date", key=True),
        *_amount_fields(
            clsprc="close",
            dnvaltrd="traded_value",
            dsmvosd="float_cap_k",
            dsmvtll="total_cap_k",
            dretwd="ret",
        ),
        Field("markettype", "market_type", "int", optional=True),
        Field("trdsta", "trade_status", "int", optional=True),
        Field("received_at", "received_at", "timestamp_ntz", optional=True),
    ),
)
MARKET_CALENDAR = Table(
    "market_calendar",
    (
        Field("markettype", "market_type", "int", key=True),
        Field("clddt", "day", "date", key=True),
        Field("state", "state", "string"),
    ),
)
RISK_FREE_RATES = Table(
    "risk_free_rates",
    (
        Field("seq", "seq", "bigint", key=True),
        Field("ratedt", "day", "date", key=True),
        Field("dayrate", "rate", "double"),
    ),
)
DOWNLOADS = Table(
    "csv_exports",
    (
        Field("file_id", "file_id", "bigint", key=True),
        Field("file_name", "file_name", "string"),
        Field("dataset", "dataset", "string"),
        Field("csv_text", "csv_text", "string"),
    ),
)

STATEMENT_TABLES = (BALANCE_SHEETS, INCOME_STATEMENTS, CASH_FLOWS, CASH_FLOWS_INDIRECT)
AMOUNT_TABLES = (*STATEMENT_TABLES, DISCLOSED_INDICATORS)
REPORT_TABLES = (ANNOUNCEMENTS, *AMOUNT_TABLES)
PANEL_INPUTS = (*REPORT_TABLES, MARKET_CALENDAR, DAILY_TRADES)

AMOUNT_COLUMNS = [name for table in AMOUNT_TABLES for name in table.amounts]
STOCK_KEY = ["stock_id"]
REPORT_KEY = ["stock_id", "period_end"]
STOCK_DAY_KEY = ["stock_id", "trade_date"]
PANEL_KEY = ["year", "stock_id", "trade_date"]
TRADE_VERSION_KEY = ["stock_id", "trade_date", "received_at"]
