"""Technical indicators over each ticker's daily series.

All frames count rows, trail the current row and include it. A rolling
result needs a full window: it is null until the window holds n rows with
values. Every window is partitioned by ticker, so one hash exchange on ticker
serves all of them; a ticker's series is bounded by the trading calendar, so
no partition grows with the number of tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import full_window, ratio, series_window, trailing

# Window lengths, in rows: short and long moving average, volatility,
# relative strength, Bollinger bands and volume average.
MA_SHORT = 7
MA_LONG = 30
VOLATILITY_WINDOW = 30
RSI_WINDOW = 14
BOLLINGER_WINDOW = 20
BOLLINGER_K = 2.0
VOLUME_WINDOW = 10

INDICATOR_COLUMNS = ["daily_return", "ma_7", "ma_30", "volatility_30", "rsi", "bb_width",
                     "volume_ma", "volume_ratio"]


def daily_return(df: DataFrame, key: str = "ticker", order: str = "trade_date",
                 price: str = "close", out: str = "daily_return") -> DataFrame:
    """close / previous row's close - 1; null on the first row, null closes or a zero previous close."""
    w = series_window(key, order)
    return df.withColumn(out, ratio(F.col(price), F.lag(price).over(w)) - 1)


def moving_average(df: DataFrame, n: int, key: str = "ticker", order: str = "trade_date",
                   col: str = "close", out: str | None = None) -> DataFrame:
    w = series_window(key, order)
    return df.withColumn(out or f"ma_{n}", full_window(F.avg, col, w, n))


def moving_averages(df: DataFrame, key: str = "ticker", order: str = "trade_date") -> DataFrame:
    w = series_window(key, order)
    return df.withColumns({
        f"ma_{MA_SHORT}": full_window(F.avg, "close", w, MA_SHORT),
        f"ma_{MA_LONG}": full_window(F.avg, "close", w, MA_LONG),
    })


def rolling_volatility(df: DataFrame, n: int = VOLATILITY_WINDOW, key: str = "ticker",
                       order: str = "trade_date", col: str = "daily_return") -> DataFrame:
    """Sample standard deviation of the last n returns; not annualised."""
    w = series_window(key, order)
    return df.withColumn(f"volatility_{n}", full_window(F.stddev_samp, col, w, n))


def gain_loss(df: DataFrame, key: str = "ticker", order: str = "trade_date") -> DataFrame:
    """Split the close-to-close change into non-negative gain and loss; 0 when unknown."""
    w = series_window(key, order)
    change = F.col("close") - F.lag("close").over(w)
    return (df.withColumn("_change", change)
              .withColumns({
                  "gain": F.coalesce(F.greatest(F.col("_change"), F.lit(0.0)), F.lit(0.0)),
                  "loss": F.coalesce(F.greatest(-F.col("_change"), F.lit(0.0)), F.lit(0.0)),
              })
              .drop("_change"))


def rsi(df: DataFrame, n: int = RSI_WINDOW, key: str = "ticker", order: str = "trade_date",
        keep_gain_loss: bool = False) -> DataFrame:
    """Relative strength index from simple n-row means of gain and loss.

    100 when there are gains and no losses, 0 for losses and no gains, null
    when both are 0 and on a ticker's first n - 1 rows.
    """
    w = series_window(key, order)
    frame = trailing(w, n)
    full = F.count(F.lit(1)).over(frame) == n
    out = (gain_loss(df, key, order)
           .withColumns({"_g": F.when(full, F.avg("gain").over(frame)),
                         "_l": F.when(full, F.avg("loss").over(frame))}))
    g, lo = F.col("_g"), F.col("_l")
    value = (F.when(lo > 0, 100.0 - 100.0 / (1.0 + g / lo))
              .when(g > 0, F.lit(100.0)))
    out = out.withColumn("rsi", value).drop("_g", "_l")
    return out if keep_gain_loss else out.drop("gain", "loss")


def bollinger_bands(df: DataFrame, n: int = BOLLINGER_WINDOW, k: float = BOLLINGER_K,
                    key: str = "ticker", order: str = "trade_date") -> DataFrame:
    """Mean +/- k sample deviations of close over n rows, and the band width in price units."""
    w = series_window(key, order)
    m = full_window(F.avg, "close", w, n)
    s = full_window(F.stddev_samp, "close", w, n)
    return (df.withColumns({"_m": m, "_s": s})
              .withColumns({"bb_upper": F.col("_m") + k * F.col("_s"),
                            "bb_lower": F.col("_m") - k * F.col("_s")})
              .withColumn("bb_width", F.col("bb_upper") - F.col("bb_lower"))
              .drop("_m", "_s"))


def volume_indicators(df: DataFrame, n: int = VOLUME_WINDOW, key: str = "ticker",
                      order: str = "trade_date") -> DataFrame:
    """n-row mean volume and the day's volume relative to it."""
    w = series_window(key, order)
    return (df.withColumn("volume_ma", full_window(F.avg, "volume", w, n))
              .withColumn("volume_ratio", ratio(F.col("volume"), F.col("volume_ma"))))


def add_indicators(df: DataFrame, key: str = "ticker", order: str = "trade_date") -> DataFrame:
    """Attach the eight indicators: return, two averages, volatility, RSI, band width, volume pair."""
    out = daily_return(df, key, order)
    out = moving_averages(out, key, order)
    out = rolling_volatility(out, key=key, order=order)
    out = rsi(out, key=key, order=order)
    out = bollinger_bands(out, key=key, order=order).drop("bb_upper", "bb_lower")
    out = volume_indicators(out, key=key, order=order)
    return out
