"""Scoring next-close forecasts against the closes they predict.

Predictions are rows (ticker, model, date, actual, prediction), where date is
the day being predicted. Every metric is one groupBy over (ticker, model);
direction accuracy needs the previous actual, which a window on the same
partitioning supplies without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import MODEL_ORDER, model_rank, nan_to_null
from barwise.operators.repair import distinct_bars

FAILED_ERROR = float("inf")
METRIC_COLUMNS = ["ticker", "model", "n", "mae", "rmse", "mape", "direction_accuracy"]
PREDICTION_COLUMNS = ["ticker", "model", "date", "actual", "prediction"]


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """The latest submission per (ticker, model, target_date); ties to the larger forecast_id.

    max_by is an aggregate, so Spark combines map-side before the shuffle and
    a heavily repeated submission costs one row per map task. A NaN
    prediction comes back as null.
    """
    latest = (forecasts.groupBy("ticker", "model", "target_date")
                       .agg(F.max_by(F.struct("forecast_id", "prediction", "made_at"),
                                     F.struct("made_at", "forecast_id")).alias("_r")))
    return latest.select("ticker", "model", "target_date",
                         F.col("_r.forecast_id").alias("forecast_id"),
                         nan_to_null(F.col("_r.prediction")).alias("prediction"),
                         F.col("_r.made_at").alias("made_at"))


def known_closes(bars: DataFrame) -> DataFrame:
    """(ticker, date, actual) for bars with a positive close, one row per (ticker, date).

    The close filter runs before exact copies collapse, so it reaches the
    Parquet scan; copies share their close, so the rows are the same.
    """
    positive = (bars.select("ticker", "trade_date", "close")
                    .filter(F.col("close").isNotNull() & (F.col("close") > 0)))
    return (distinct_bars(positive)
            .select("ticker", F.col("trade_date").alias("date"), F.col("close").alias("actual")))


def align_forecasts(latest: DataFrame, closes: DataFrame) -> DataFrame:
    """Pair each non-null latest prediction with the actual close of the day it predicts."""
    preds = (latest.filter(F.col("prediction").isNotNull())
                   .select("ticker", "model", F.col("target_date").alias("date"), "prediction"))
    return preds.join(closes, ["ticker", "date"]).select(*PREDICTION_COLUMNS)


def forecast_metrics(predictions: DataFrame, keys: tuple[str, ...] = ("ticker", "model")) -> DataFrame:
    """MAE, RMSE, MAPE (percent) and direction accuracy (percent) per ticker and model.

    Direction accuracy counts steps i = 2..n where the actual and the
    prediction move the same way from the previous actual; flat is its own
    direction, and a single prediction scores 0. A zero actual has no
    percentage error, so MAPE skips it.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    y, p = F.col("actual"), F.col("prediction")
    prev = F.lag("actual").over(w)
    scored = predictions.withColumn("_prev", prev)
    hit = F.when(F.col("_prev").isNotNull(),
                 (F.signum(y - F.col("_prev")) == F.signum(p - F.col("_prev"))).cast("double"))
    err = y - p
    return (scored.groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.avg(F.abs(err)).alias("mae"),
                       F.sqrt(F.avg(err * err)).alias("rmse"),
                       (100.0 * F.avg(F.abs(F.try_divide(err, y)))).alias("mape"),
                       F.coalesce(100.0 * F.avg(hit), F.lit(0.0)).alias("direction_accuracy")))


def model_grid(tickers: DataFrame) -> DataFrame:
    """Every ticker with each of the three model names; an explode, not a join."""
    return (tickers.select("ticker").distinct()
                   .select("ticker", F.explode(F.array(*[F.lit(m) for m in MODEL_ORDER])).alias("model")))


def failed_model_metrics(grid: DataFrame, predictions: DataFrame) -> DataFrame:
    """Grid pairs with no prediction: n = 0, infinite errors, zero direction accuracy."""
    scored = predictions.select("ticker", "model").distinct()
    missing = grid.join(scored, ["ticker", "model"], "left_anti")
    return missing.select("ticker", "model", F.lit(0).cast("long").alias("n"),
                          F.lit(FAILED_ERROR).alias("mae"), F.lit(FAILED_ERROR).alias("rmse"),
                          F.lit(FAILED_ERROR).alias("mape"), F.lit(0.0).alias("direction_accuracy"))


def compare_models(grid: DataFrame, metrics: DataFrame) -> DataFrame:
    """All three models per ticker with metrics (failure values when absent) and two ranks.

    Ranks use unrounded values and break ties in the order Linear
    Regression, Random Forest, ARIMA.
    """
    known = metrics.filter(F.col("model").isin(MODEL_ORDER))
    table = (grid.join(known, ["ticker", "model"], "left")
                 .select("ticker", "model",
                         F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                         F.coalesce("mae", F.lit(FAILED_ERROR)).alias("mae"),
                         F.coalesce("rmse", F.lit(FAILED_ERROR)).alias("rmse"),
                         F.coalesce("mape", F.lit(FAILED_ERROR)).alias("mape"),
                         F.coalesce("direction_accuracy", F.lit(0.0)).alias("direction_accuracy")))
    order = model_rank("model")
    by_mae = Window.partitionBy("ticker").orderBy(F.col("mae").asc(), order)
    by_dir = Window.partitionBy("ticker").orderBy(F.col("direction_accuracy").desc(), order)
    return table.withColumns({"mae_rank": F.row_number().over(by_mae),
                              "direction_rank": F.row_number().over(by_dir)})


def best_model_by_mae(comparison: DataFrame) -> DataFrame:
    return comparison.filter(F.col("mae_rank") == 1).select("ticker", "model", "mae")


def best_model_by_direction(comparison: DataFrame) -> DataFrame:
    return (comparison.filter(F.col("direction_rank") == 1)
                      .select("ticker", "model", "direction_accuracy"))


def best_model_predictions(predictions: DataFrame, best: DataFrame) -> DataFrame:
    """Predictions of each ticker's chosen model only."""
    return predictions.join(best.select("ticker", "model"), ["ticker", "model"], "left_semi")
