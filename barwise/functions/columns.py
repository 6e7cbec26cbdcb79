"""Column expressions shared by the operators.

Everything here returns a pyspark Column built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Model names, in the order used to break ties between models.
MODEL_ORDER = ["Linear Regression", "Random Forest", "ARIMA"]


def series_window(key: str | list[str] = "ticker", order: str = "trade_date") -> WindowSpec:
    """Rows of one series in time order."""
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """This row and the n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: WindowSpec) -> WindowSpec:
    """Every row up to and including this one."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_window(agg, col: str | Column, w: WindowSpec, n: int) -> Column:
    """agg over the trailing n rows, or null unless all n rows hold a value."""
    c = F.col(col) if isinstance(col, str) else col
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, agg(c).over(frame))


def nan_to_null(col: str | Column) -> Column:
    """NaN means missing; Spark treats NaN as a value, so turn it into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is zero or either side is null."""
    return F.try_divide(num, den)


def month_key(col: str | Column = "trade_date") -> Column:
    """Calendar month of a date as yyyy-MM."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")


def model_rank(col: str | Column = "model") -> Column:
    """Position of a model name in MODEL_ORDER (0-based); other names sort last."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(len(MODEL_ORDER))
    for i, name in reversed(list(enumerate(MODEL_ORDER))):
        expr = F.when(c == name, F.lit(i)).otherwise(expr)
    return expr
