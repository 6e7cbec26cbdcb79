"""Per-ticker statistics of returns, and the reports built on them.

All aggregates are plain groupBy aggregations, which Spark runs with a
map-side partial aggregate before the shuffle. Top-1 reports use
orderBy(...).limit(1), which Spark plans as a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import month_key, series_window
from barwise.functions.ranking import global_row_number

QUANTILES = [0.05, 0.5, 0.95]
# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def list_tickers(bars: DataFrame) -> DataFrame:
    return bars.select("ticker").distinct()


def series_summary(bars: DataFrame) -> DataFrame:
    """First and last trading day and number of distinct trading days per ticker."""
    return bars.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count_distinct("trade_date").alias("n_days"),
    )


def head_per_ticker(bars: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest rows of each ticker, numbered from 1."""
    w = series_window()
    return (bars.withColumn("row_no", F.row_number().over(w))
                .filter(F.col("row_no") <= n))


def head_panel(bars: DataFrame, n: int = 15) -> DataFrame:
    """The first n rows of the panel ordered by ticker and date."""
    return bars.orderBy("ticker", "trade_date").limit(n)


def average_return(returns: DataFrame) -> DataFrame:
    """Mean of the non-null daily returns per ticker; tickers without any are omitted."""
    return (returns.groupBy("ticker")
                   .agg(F.avg("daily_return").alias("avg_return"),
                        F.count("daily_return").alias("n_returns"))
                   .filter(F.col("n_returns") > 0))


def top_average_return(averages: DataFrame) -> DataFrame:
    """The ticker with the highest mean return; ties to the ticker that sorts first."""
    return (averages.filter(F.col("avg_return").isNotNull())
                    .orderBy(F.col("avg_return").desc(), F.col("ticker").asc())
                    .limit(1)
                    .select("ticker", "avg_return"))


def monthly_volatility(returns: DataFrame) -> DataFrame:
    """Sample standard deviation of daily returns per ticker and yyyy-MM month."""
    return (returns.withColumn("month", month_key("trade_date"))
                   .groupBy("ticker", "month")
                   .agg(F.count("daily_return").alias("n_returns"),
                        F.stddev_samp("daily_return").alias("volatility")))


def most_volatile_month(monthly: DataFrame) -> DataFrame:
    """The (ticker, month) with the largest non-null volatility; ties to ticker, then month."""
    return (monthly.filter(F.col("volatility").isNotNull())
                   .orderBy(F.col("volatility").desc(), F.col("ticker").asc(), F.col("month").asc())
                   .limit(1)
                   .select("ticker", "month", "volatility"))


def ticker_leaderboard(tickers: DataFrame, averages: DataFrame, monthly: DataFrame) -> DataFrame:
    """Rank every ticker by mean return and by its worst monthly volatility.

    Nulls rank last and ties go to the ticker that sorts first, so ranks
    never repeat. Ranks are numbered without a single-partition window.
    """
    worst = monthly.groupBy("ticker").agg(F.max("volatility").alias("max_volatility"))
    board = (tickers.join(averages.select("ticker", "avg_return"), "ticker", "left")
                    .join(worst, "ticker", "left"))
    board = global_row_number(board, [F.col("avg_return").desc_nulls_last(), F.col("ticker").asc()],
                              "return_rank")
    board = global_row_number(board, [F.col("max_volatility").desc_nulls_last(), F.col("ticker").asc()],
                              "volatility_rank")
    return board.select("ticker", "avg_return", "return_rank", "max_volatility", "volatility_rank")


def return_quantiles(returns: DataFrame, quantiles: list[float] | None = None,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each ticker's daily returns."""
    qs = quantiles or QUANTILES
    agg = (returns.groupBy("ticker")
                  .agg(F.count("daily_return").alias("n"),
                       F.percentile_approx("daily_return", qs, accuracy).alias("_q"))
                  .filter(F.col("n") > 0))
    names = [f"p{int(round(q * 100)):02d}" for q in qs]
    return agg.select("ticker", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def active_tickers_by_month(bars: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct tickers with a known close in each calendar month.

    A HyperLogLog++ sketch per month: partial sketches merge across tasks, so
    a month is one small sketch however many rows it holds.
    """
    known = F.when(F.col("close").isNotNull(), F.col("ticker"))
    return (bars.withColumn("month", month_key("trade_date"))
                .groupBy("month")
                .agg(F.approx_count_distinct(known, rsd).alias("active_tickers")))


def market_beta(returns: DataFrame, index: str) -> DataFrame:
    """Beta and correlation of each ticker's daily returns with those of an index.

    Days on which either return is missing are left out, and so are tickers with
    fewer than two days. The index has at most one row per trading day, however
    many tickers there are, so it is sent to every task.
    """
    known = returns.filter(F.col("daily_return").isNotNull())
    market = known.filter(F.col("ticker") == index).select("trade_date", F.col("daily_return").alias("market"))
    own, market_return = F.col("daily_return"), F.col("market")
    varies = {c: F.min(c) != F.max(c) for c in ("daily_return", "market")}
    return (known.join(F.broadcast(market), "trade_date").groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.when(varies["market"], F.try_divide(F.covar_pop(own, market_return), F.var_pop(market_return))).alias("beta"),
        F.when(varies["market"] & varies["daily_return"], F.corr(own, market_return)).alias("correlation"))
        .filter("n > 1"))
