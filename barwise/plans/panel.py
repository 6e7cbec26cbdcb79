"""Jobs over the warehouse panel: repair, indicators and return statistics.

Each job takes a SparkSession and the directory holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators import repair, stats
from barwise.operators.panel import (
    PANEL_COLUMNS, prepare_panel as build_panel, select_tickers, sort_panel as in_order, trailing_years as cut)
from barwise.session import new_table_path, write_table
from barwise.sources.tables import daily_bars

AS_OF = "2025-12-31"
YEARS = 10
INDEX = "zqi100.idx"
KEYS = ["ticker", "trade_date"]


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return repair.distinct_series(daily_bars(spark, base_dir))


def _returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.daily_return(_bars(spark, base_dir).select("ticker", "trade_date", "close"))


def daily_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close return of every ticker and day, as a fraction."""
    return _returns(spark, base_dir).select(*KEYS, "daily_return")


def moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """7- and 30-row trailing means of close."""
    df = _bars(spark, base_dir).select(*KEYS, "close")
    return ind.moving_averages(df).select(*KEYS, "ma_7", "ma_30")


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-row sample deviation of daily returns."""
    return ind.rolling_volatility(_returns(spark, base_dir)).select(*KEYS, "volatility_30")


def gain_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-negative gain and loss of each close-to-close change."""
    df = _bars(spark, base_dir).select(*KEYS, "close")
    return ind.gain_loss(df).select(*KEYS, "gain", "loss")


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    """14-row relative strength index from simple means of gains and losses."""
    df = _bars(spark, base_dir).select(*KEYS, "close")
    return ind.rsi(df).select(*KEYS, "rsi")


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """20-row bands of close at two sample deviations, and their width."""
    df = _bars(spark, base_dir).select(*KEYS, "close")
    return ind.bollinger_bands(df).select(*KEYS, "bb_upper", "bb_lower", "bb_width")


def volume_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-row mean volume and the day's ratio to it."""
    df = _bars(spark, base_dir).select(*KEYS, "volume")
    return ind.volume_indicators(df).select(*KEYS, "volume_ma", "volume_ratio")


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per ticker and value column, before repair."""
    return repair.missing_counts(_bars(spark, base_dir))


def interpolate_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close with interior gaps filled by straight lines over row positions."""
    df = _bars(spark, base_dir).select(*KEYS, "close")
    return repair.interpolate_linear(df, ["close"]).select(*KEYS, "close")


def forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close carried forward over gaps."""
    df = _bars(spark, base_dir).select(*KEYS, "close")
    return repair.forward_fill(df, ["close"]).select(*KEYS, "close")


def backward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close carried backward over gaps."""
    df = _bars(spark, base_dir).select(*KEYS, "close")
    return repair.backward_fill(df, ["close"]).select(*KEYS, "close")


def fill_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value column repaired: interpolation, then forward and backward fill."""
    return repair.fill_gaps(_bars(spark, base_dir)).select(*PANEL_COLUMNS[:8])


def trailing_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars strictly after 2025-12-31 minus ten years, values unchanged."""
    return cut(_bars(spark, base_dir), AS_OF, YEARS).select(*PANEL_COLUMNS[:8])


def list_tickers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tickers, as written."""
    return stats.list_tickers(daily_bars(spark, base_dir))


def series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day, last day and trading-day count per ticker."""
    return stats.series_summary(daily_bars(spark, base_dir).select(*KEYS))


def head_per_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five trading days of every ticker."""
    out = stats.head_per_ticker(_bars(spark, base_dir))
    return out.select("ticker", "row_no", *PANEL_COLUMNS[1:8])


def prepared_panel(spark: SparkSession, base_dir: str, as_of: str = AS_OF, years: int = YEARS) -> DataFrame:
    """The analysis panel, written as a table and read back."""
    return write_table(build_panel(daily_bars(spark, base_dir), as_of, years), "prepared_panel")


def prepare_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated, repaired, trailing-ten-year panel with the eight indicators."""
    return prepared_panel(spark, base_dir)


def select_ticker(spark: SparkSession, base_dir: str, ticker: str = INDEX) -> DataFrame:
    """One ticker's prepared series; if the panel lacks it, the tickers it has are written as a table that the log names."""
    series = build_panel(select_tickers(daily_bars(spark, base_dir), [ticker]), AS_OF, YEARS)
    if series.isEmpty():
        path = new_table_path(spark, "available-tickers")
        write_table(list_tickers(spark, base_dir).orderBy("ticker"), "available-tickers", path)
        logging.getLogger(__name__).warning("no ticker %r; those there are: %s", ticker, path)
    return series


def sort_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired panel in order of ticker and trading day."""
    return in_order(fill_gaps(spark, base_dir))


def average_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily return per ticker."""
    return stats.average_return(_returns(spark, base_dir))


def top_average_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticker with the highest mean daily return."""
    return stats.top_average_return(stats.average_return(_returns(spark, base_dir)))


def monthly_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return deviation per ticker and calendar month."""
    return stats.monthly_volatility(_returns(spark, base_dir))


def most_volatile_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ticker-month with the highest return deviation."""
    return stats.most_volatile_month(stats.monthly_volatility(_returns(spark, base_dir)))


def ticker_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticker ranked by mean return and by worst monthly volatility."""
    returns = _returns(spark, base_dir)
    tickers = stats.list_tickers(daily_bars(spark, base_dir))
    return stats.ticker_leaderboard(tickers, stats.average_return(returns),
                                    stats.monthly_volatility(returns))


def return_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily returns per ticker."""
    return stats.return_quantiles(_returns(spark, base_dir))


def approx_active_tickers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct tickers with a known close per month."""
    return stats.active_tickers_by_month(daily_bars(spark, base_dir).select(*KEYS, "close"))


def panel_exploration(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory job: repair, returns, best mean return and most volatile month.

    Before repair it writes the per-ticker null counts; it writes the
    repaired panel and two previews of it (first five rows per ticker, first
    15 rows of the panel) as tables beside the answer, for the analyst to
    inspect.
    """
    bars = _bars(spark, base_dir)
    write_table(repair.missing_counts(bars), "exploration_missing_counts")
    # Repaired once and written: the previews and the returns all read it.
    repaired = write_table(repair.fill_gaps(bars).select(*PANEL_COLUMNS[:8]), "exploration_repaired")
    write_table(stats.head_per_ticker(repaired), "exploration_head_per_ticker")
    write_table(stats.head_panel(repaired), "exploration_head_panel")
    returns = ind.daily_return(repaired.select(*KEYS, "close"))
    best = stats.top_average_return(stats.average_return(returns))
    volatile = stats.most_volatile_month(stats.monthly_volatility(returns))
    # Both sides hold at most one row; a full join on a constant keeps the
    # answer even when one of them is empty.
    left = best.select(F.lit(1).alias("_one"), F.col("ticker").alias("best_ticker"),
                       F.col("avg_return").alias("best_avg_return"))
    right = volatile.select(F.lit(1).alias("_one"), F.col("ticker").alias("volatile_ticker"),
                            F.col("month").alias("volatile_month"),
                            F.col("volatility").alias("volatile_std"))
    return left.join(right, "_one", "full").drop("_one")


def head_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preview of the repaired panel: its first 15 rows by ticker and date."""
    return stats.head_panel(repair.fill_gaps(_bars(spark, base_dir))).select(*PANEL_COLUMNS[:8])


def market_beta(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each ticker's daily returns move with the market index."""
    return stats.market_beta(_returns(spark, base_dir), INDEX)
