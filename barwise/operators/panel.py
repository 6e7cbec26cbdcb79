"""The analysis panel: repaired bars of the trailing years with indicators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.indicators import add_indicators
from barwise.operators.repair import distinct_series, fill_gaps

DEFAULT_YEARS = 10

PANEL_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "open_int",
                 "daily_return", "ma_7", "ma_30", "volatility_30", "rsi", "bb_width",
                 "volume_ma", "volume_ratio"]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def trailing_years(df: DataFrame, as_of: str | dt.date, years: int | None = DEFAULT_YEARS,
                   order: str = "trade_date") -> DataFrame:
    """Keep rows strictly after as_of minus the given calendar years.

    years=None keeps everything. The cutoff is a literal date, so the filter
    reaches the Parquet scan when nothing before it blocks pushdown.
    """
    if years is None:
        return df
    cutoff = F.add_months(F.lit(_as_date(as_of)), -12 * years)
    return df.filter(F.col(order) > cutoff)


def prepare_panel(bars: DataFrame, as_of: str | dt.date, years: int | None = DEFAULT_YEARS) -> DataFrame:
    """Deduplicate, repair every row, cut to the trailing years, then add indicators.

    Repair runs before the cutoff so gaps that straddle it are filled from
    older rows; indicators run after it, so their warm-up restarts at the
    cutoff. Interpolation reads later rows, so repaired values can carry
    information from the future into features.
    """
    repaired = fill_gaps(distinct_series(bars))
    kept = trailing_years(repaired, as_of, years)
    return add_indicators(kept).select(*PANEL_COLUMNS)


def select_tickers(df: DataFrame, tickers: list[str], key: str = "ticker") -> DataFrame:
    """Rows of the given tickers only; the filter reaches the Parquet scan when placed early."""
    return df.filter(F.col(key).isin(list(tickers)))


def sort_panel(df: DataFrame, key: str = "ticker", order: str = "trade_date") -> DataFrame:
    """The panel in ticker, then date order, for output.

    Operators never depend on row order (windows carry their own ordering),
    so this is only for presenting or writing sorted files; Spark sorts with
    a range exchange, not in one task.
    """
    return df.orderBy(key, order)
