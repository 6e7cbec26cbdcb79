"""Gap repair of daily series.

Every operator works per ticker in trade_date order and only adds or
replaces columns; no row is added or removed. Window frames always run from
the start of the series to the current row (ascending or descending), which
Spark evaluates in one pass per partition; a frame running to the end of the
series would be quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import running

VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]
NULL_COUNT_COLUMNS = ["open", "high", "low", "close", "volume", "open_int"]


def distinct_bars(bars: DataFrame, key: str = "ticker", order: str = "trade_date") -> DataFrame:
    """Collapse exact repeated rows to one per (key, order).

    A hash aggregate with map-side combine: copies collapse before the
    shuffle, so even a key repeated a huge number of times costs one row of
    shuffle per map task.
    """
    return bars.dropDuplicates([key, order])


def distinct_series(bars: DataFrame, key: str = "ticker", order: str = "trade_date") -> DataFrame:
    """Like ``distinct_bars``, for a panel with few copies whose series are read next.

    Rows are dealt by series first, so the windows that follow need no
    further exchange.
    """
    return distinct_bars(bars.repartition(key), key, order)


def _windows(key: str, order: str):
    up = Window.partitionBy(key).orderBy(F.col(order).asc())
    down = Window.partitionBy(key).orderBy(F.col(order).desc())
    return up, down


def _known(col: str, pos: Column) -> Column:
    return F.when(F.col(col).isNotNull(), F.struct(pos.alias("pos"), F.col(col).alias("v")))


def _neighbours(col: str, pos: Column, up, down) -> tuple[Column, Column]:
    """The nearest known (position, value) at or before, and at or after, each row."""
    before = F.last(_known(col, pos), ignorenulls=True).over(running(up))
    after = F.last(_known(col, pos), ignorenulls=True).over(running(down))
    return before, after


def _line(before: Column, after: Column, pos: Column) -> Column:
    """Straight line between two known neighbours, by row position."""
    a, i = before["v"], before["pos"]
    b, j = after["v"], after["pos"]
    return F.when(j > i, a + (b - a) * (pos - i) / (j - i))


def _with_neighbours(df: DataFrame, cols: list[str], key: str, order: str) -> DataFrame:
    up, down = _windows(key, order)
    out = df.withColumn("_pos", F.row_number().over(up))
    pos = F.col("_pos")
    exprs = {}
    for c in cols:
        before, after = _neighbours(c, pos, up, down)
        exprs[f"_before_{c}"] = before
        exprs[f"_after_{c}"] = after
    return out.withColumns(exprs)


def interpolate_linear(df: DataFrame, cols: list[str] | None = None, key: str = "ticker",
                       order: str = "trade_date") -> DataFrame:
    """Fill nulls between two known values by a straight line over row positions.

    Nulls after the last known value take it; nulls before the first known
    value stay null.
    """
    cols = cols or ["close"]
    out = _with_neighbours(df, cols, key, order)
    pos = F.col("_pos")
    repaired = {}
    for c in cols:
        before, after = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        repaired[c] = F.coalesce(F.col(c), _line(before, after, pos), before["v"])
    return out.withColumns(repaired).drop("_pos", *[f"_{s}_{c}" for c in cols for s in ("before", "after")])


def forward_fill(df: DataFrame, cols: list[str] | None = None, key: str = "ticker",
                 order: str = "trade_date") -> DataFrame:
    """Replace a null by the latest earlier known value of the same ticker."""
    cols = cols or ["close"]
    up, _ = _windows(key, order)
    return df.withColumns({c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(running(up)))
                           for c in cols})


def backward_fill(df: DataFrame, cols: list[str] | None = None, key: str = "ticker",
                  order: str = "trade_date") -> DataFrame:
    """Replace a null by the earliest later known value of the same ticker."""
    cols = cols or ["close"]
    _, down = _windows(key, order)
    return df.withColumns({c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(running(down)))
                           for c in cols})


def fill_gaps(df: DataFrame, cols: list[str] | None = None, key: str = "ticker",
              order: str = "trade_date") -> DataFrame:
    """Interpolate inside gaps, then forward fill, then backward fill, column by column.

    A column with no known value for a ticker stays null. Repairing the
    output again changes nothing.
    """
    cols = cols or VALUE_COLUMNS
    out = _with_neighbours(df, cols, key, order)
    pos = F.col("_pos")
    repaired = {}
    for c in cols:
        before, after = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        repaired[c] = F.coalesce(F.col(c), _line(before, after, pos), before["v"], after["v"])
    return out.withColumns(repaired).drop("_pos", *[f"_{s}_{c}" for c in cols for s in ("before", "after")])


def missing_counts(bars: DataFrame, cols: list[str] | None = None, key: str = "ticker") -> DataFrame:
    """Rows and nulls per column for each ticker, before any repair."""
    cols = cols or NULL_COUNT_COLUMNS
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols]
    return bars.groupBy(key).agg(*aggs)
