"""Run configuration: sample bounds, markets, window sizes and calculation mode."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Frame:
    """A trailing window frame of ``size`` periods that ends ``skip`` before the current period.

    A statistic over the window is null unless there are at least ``min_obs`` non-null values.
    """

    size: int
    skip: int
    min_obs: int

    def __post_init__(self) -> None:
        if self.skip < 0 or not 1 <= self.min_obs <= self.size:
            raise ValueError(f"{self} needs skip >= 0 and 1 <= min_obs <= size")

    @property
    def reach(self) -> int:
        """The lookback, in periods, from the current period to the start of the window."""
        return self.skip + self.size - 1


@dataclass(frozen=True)
class PanelConfig:
    """Configuration for building the panel.

    Attributes:
        corrected: Use the corrected mode, in which no report is dropped or used before publication,
            turnover and illiquidity are averaged, and reversal is a net return.
        first_period: First accounting period to read. Periods before ``first_report_year`` are used
            only for fills and lags.
        last_period: Last accounting period to read.
        first_report_year: First fiscal year whose reports may take effect.
        first_trade_year: First year of trades to read. Years before ``first_output_year`` are used
            only for forward fills and rolling windows.
        first_output_year: First year of the panel.
        last_year: Last year of the trades and of the panel.
        markets: Codes of the markets that define the trading calendar.
        short_frame: Window for volatility, maximum return, reversal and illiquidity.
        long_frame: Window for average turnover and rolling market beta.
        lagged_frame: Window for ``abnormal_turnover`` in the default mode.
        max_group_rows: Maximum group size that a single task may sort. Larger groups are split.
    """

    corrected: bool = False
    first_period: date = date(2004, 1, 1)
    last_period: date = date(2024, 9, 30)
    first_report_year: int = 2005
    first_trade_year: int = 2005
    first_output_year: int = 2007
    last_year: int = 2024
    markets: tuple[int, ...] = (1, 4, 16, 32, 64)
    short_frame: Frame = Frame(size=20, skip=1, min_obs=15)
    long_frame: Frame = Frame(size=250, skip=1, min_obs=120)
    lagged_frame: Frame = Frame(size=250, skip=20, min_obs=120)
    max_group_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if not self.first_trade_year <= self.first_output_year <= self.last_year:
            raise ValueError(
                "expected first_trade_year <= first_output_year <= last_year"
            )
        if self.first_period > self.last_period:
            raise ValueError("expected first_period <= last_period")

    def in_mode(self, corrected: bool) -> PanelConfig:
        """Return a copy of this config with the given mode."""
        return replace(self, corrected=corrected)

    @property
    def first_trade_date(self) -> date:
        return date(self.first_trade_year, 1, 1)

    @property
    def first_output_date(self) -> date:
        return date(self.first_output_year, 1, 1)

    @property
    def last_date(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def output_years(self) -> range:
        return range(self.first_output_year, self.last_year + 1)

    @property
    def longest_reach(self) -> int:
        """The maximum lookback across all windows, in periods."""
        return max(
            self.short_frame.reach, self.long_frame.reach, self.lagged_frame.reach
        )

    @property
    def fingerprint(self) -> str:
        """The settings that affect results, as a string. Stored panels reject a mismatch."""
        return repr(replace(self, max_group_rows=0))


DEFAULT_CONFIG = PanelConfig()
