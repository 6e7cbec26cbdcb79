"""Model inputs from the prepared panel: complete rows, a chronological split,
lag features and next-close targets.

Splits and features are per ticker; a ticker's rows never cross into another
ticker, and lags and targets never cross from the training rows into the
test rows. All windows partition by ticker (and split), so one exchange on
ticker serves the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.panel import PANEL_COLUMNS

TRAIN_RATIO = 0.8
LOOKBACK = 5
# The seven forest features, in their fixed order.
FOREST_FEATURES = ["ma_7", "ma_30", "rsi", "bb_width", "daily_return", "volume_ratio", "volatility_30"]


def select_features(panel: DataFrame) -> DataFrame:
    """The seven features after the keys, for rows where all seven are present."""
    return (panel.select("ticker", "trade_date", *FOREST_FEATURES)
                 .na.drop("any", subset=FOREST_FEATURES))


def chronological_split(panel: DataFrame, ratio: float = TRAIN_RATIO) -> DataFrame:
    """Drop incomplete rows, number the rest by date, first floor(n * ratio) train, rest test."""
    complete = panel.na.drop("any", subset=PANEL_COLUMNS)
    w = Window.partitionBy("ticker").orderBy("trade_date")
    whole = Window.partitionBy("ticker")
    numbered = complete.withColumns({"row_no": F.row_number().over(w),
                                     "_n": F.count(F.lit(1)).over(whole)})
    train = F.col("row_no") <= F.floor(F.col("_n") * F.lit(float(ratio)))
    return (numbered.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))
                    .drop("_n"))


def split_summary(split: DataFrame) -> DataFrame:
    """First and last date and row count of each ticker's train and test sets."""
    return split.groupBy("ticker", "split").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _split_window():
    return Window.partitionBy("ticker", "split").orderBy("trade_date")


def lag_features(split: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """The previous `lookback` closes of the same split, oldest first, with the close as target."""
    w = _split_window()
    lags = F.array(*[F.lag("close", k).over(w) for k in range(lookback, 0, -1)])
    return (split.withColumns({"_k": F.row_number().over(w), "lags": lags})
                 .filter(F.col("_k") > lookback)
                 .select("ticker", "split", "trade_date", "lags", F.col("close").alias("target")))


def next_close_target(split: DataFrame) -> DataFrame:
    """Each row's seven features with the next row of the same split as target."""
    w = _split_window()
    return (split.withColumns({"target_date": F.lead("trade_date").over(w),
                               "target": F.lead("close").over(w)})
                 .filter(F.col("target_date").isNotNull())
                 .select("ticker", "split", "trade_date", "target_date", "target", *FOREST_FEATURES))


def training_closes(split: DataFrame) -> DataFrame:
    """Training closes with their position 1..T in the ticker's training series."""
    return (split.filter(F.col("split") == "train")
                 .select("ticker", "trade_date", F.col("row_no").alias("t"), "close"))


def test_rows(split: DataFrame) -> DataFrame:
    """Test rows numbered 1..m by date: step k of a forecast from the end of training."""
    w = Window.partitionBy("ticker").orderBy("trade_date")
    return (split.filter(F.col("split") == "test")
                 .select("ticker", "trade_date", "close")
                 .withColumn("step", F.row_number().over(w)))
