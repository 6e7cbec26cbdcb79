"""The augmented Dickey-Fuller test of every ticker's closes, from one row of sums each.

The test regresses each day's change on the level before it, on earlier changes and on a
constant. All these regressions, for any number of earlier changes, need only products of
two columns of the same series some days apart, summed. Spark sums them once over the whole
series; the days at either end that a regression leaves out are taken off again, for
which the first and last changes are kept. Only the small systems of equations are solved
in Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.session import ship_package

SIGNIFICANCE = 0.05
# Enough for 8,100 closes; longer series are tested with as many earlier changes.
MOST_LAGS = 36
# A regression that leaves less than this share of the changes' squares is an exact fit.
LEAST_REST = 1e-10

# MacKinnon (1994) response-surface coefficients for the p-value of the
# t-statistic with a constant and one series: the small-p and large-p
# polynomials (lowest order first), the switch point, and the bounds outside
# which the p-value is 0 or 1.
SMALLP = [2.1659, 1.4412, 0.038269]
LARGEP = [1.7339, 0.93202, -0.12745, -0.010368]
TAU_STAR = -1.61
TAU_MIN = -18.83
TAU_MAX = 2.74

SCHEMA = "ticker string, adf_stat double, p_value double, used_lag int, n_obs int, n_closes int"


def p_value(stat: float) -> float:
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    coefs = SMALLP if stat <= TAU_STAR else LARGEP
    return 0.5 * math.erfc(-sum(c * stat**i for i, c in enumerate(coefs)) / math.sqrt(2.0))


def series_sums(train: DataFrame, lags: int) -> DataFrame:
    """Per ticker: sums of the changes' products with earlier changes and levels, and the outer changes."""
    in_time = Window.partitionBy("ticker").orderBy("t")
    rows = train.select("ticker", "t", "close").withColumns({
        # levels from the first close on, as sums of large squares would lose digits
        "before": F.lag("close").over(in_time) - F.first("close").over(in_time),
        "change": F.col("close") - F.lag("close").over(in_time)})
    earlier = [F.col("change"), *(F.col(f"change_{i}") for i in range(1, lags + 1))]
    rows = rows.withColumns({f"change_{i}": F.lag("change", i).over(in_time) for i in range(1, lags + 1)})
    last = F.max_by(F.array(*earlier[:lags]), "t")
    first = F.array_sort(F.collect_list(F.when(F.col("t").between(2, lags + 1), F.struct("t", "change"))))
    return rows.groupBy("ticker").agg(
        F.count("*").alias("n_closes"), F.array(*(F.sum(F.col("change") * c) for c in earlier)).alias("with_change"),
        F.array(*(F.sum(F.col("before") * c) for c in earlier)).alias("with_level"),
        F.sum(F.col("before") * F.col("before")).alias("level_squares"), F.sum("before").alias("levels"),
        F.sum("change").alias("changes"), first["change"].alias("first"), last.alias("last"))


def _products(row: dict, skipped: int, lags: int) -> np.ndarray:
    """Summed products of all columns over the days after the first ``skipped`` changes.

    Columns are the level before, a constant, and the change, now and up to ``lags`` days earlier.
    """
    first, last = np.asarray(row["first"], float), np.asarray(row["last"], float)[::-1]
    n = row["n_closes"] - 1
    levels = np.concatenate([[0.0], np.cumsum(first)])
    out = np.zeros((lags + 3, lags + 3))
    out[0, 0] = row["level_squares"] - levels[:skipped] @ levels[:skipped]
    out[0, 1] = row["levels"] - levels[:skipped].sum()
    out[1, 1] = n - skipped
    for i in range(lags + 1):
        # the change i days ago runs from the day skipped - i on, and up to i days before the end
        out[1, 2 + i] = row["changes"] - first[:skipped - i].sum() - last[len(last) - i:].sum()
        out[0, 2 + i] = row["with_level"][i] - levels[i:skipped] @ first[:skipped - i]
        for j in range(i, lags + 1):
            apart = j - i
            begin = first[apart:skipped - i] @ first[:max(skipped - j, 0)]
            end = last[len(last) - i:] @ last[len(last) - j:len(last) - apart]
            out[2 + i, 2 + j] = row["with_change"][apart] - begin - end
    return out + np.triu(out, 1).T


def _regress(products: np.ndarray, lags: int) -> tuple[float, float, np.ndarray] | None:
    """(rest, coefficient of the level, its variance without the rest) for so many earlier changes."""
    columns = [0, 1, *range(3, 3 + lags)]
    x, xy, yy = products[np.ix_(columns, columns)], products[columns, 2], products[2, 2]
    scale = np.sqrt(np.diag(x))
    if not yy > 0 or not (scale > 0).all():
        return None
    alike = x / np.outer(scale, scale)
    if np.linalg.cond(alike) > 1e12:
        return None
    inverse = np.linalg.inv(alike) / np.outer(scale, scale)
    found = inverse @ xy
    rest = yy - found @ xy
    return (rest, found[0], inverse[0, 0]) if rest > LEAST_REST * yy else None


def solve_sums(row: dict, most_lags: int = MOST_LAGS) -> tuple[float, float, int, int] | None:
    """(statistic, p-value, earlier changes used, days) from a row of ``series_sums``, or None.

    How many earlier changes are used is chosen by AIC over the same days for all.
    """
    closes = row["n_closes"]
    most = min(closes // 2 - 2, math.ceil(12.0 * (closes / 100.0) ** 0.25), most_lags)
    days = closes - 1 - most
    if most < 0 or days <= most + 2:
        return None
    products, choices = _products(row, most, most), []
    for lags in range(most + 1):
        if found := _regress(products, lags):
            choices.append((days * (math.log(2 * math.pi * found[0] / days) + 1) + 2 * (lags + 2), lags))
    if not choices:
        return None
    lags = min(choices)[1]
    days = closes - 1 - lags
    found = _regress(_products(row, lags, lags), lags)
    if not found or days <= lags + 2:
        return None
    rest, level, variance = found
    stat = level / math.sqrt(variance * rest / (days - lags - 2))
    return stat, p_value(stat), lags, days


def adf_test(train: DataFrame, *, most_lags: int = MOST_LAGS) -> DataFrame:
    """The statistic (with a constant) and MacKinnon's p-value of every ticker's closes.

    train has (ticker, t, close), t from 1 without gaps. Series that are too short, never
    move, or rise by the same amount every day have null results.
    """
    ship_package(train.sparkSession)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_dict("records")
            found = [solve_sums(row, most_lags) or (None,) * 4 for row in rows]
            out = pd.DataFrame(found, columns=["adf_stat", "p_value", "used_lag", "n_obs"], dtype=object)
            yield out.assign(ticker=batch["ticker"].to_numpy(), n_closes=batch["n_closes"].to_numpy())

    return series_sums(train, most_lags).mapInPandas(solve, SCHEMA)


def stationarity_flag(adf: DataFrame, level: float = SIGNIFICANCE) -> DataFrame:
    """Non-stationary when the p-value exceeds the level; null without a p-value."""
    return adf.select("ticker", "adf_stat", "p_value", (F.col("p_value") > level).alias("non_stationary"))
