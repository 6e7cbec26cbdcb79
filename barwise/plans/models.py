"""Training jobs: split the prepared panel, fit three forecasters per ticker,
forecast the test span, score and compare them, and backtest the winner.

Each job derives its inputs from daily_bars with Spark. The heavier jobs
write the model rows and fitted models as tables, which both lets the three
models share one computation of the panel and cuts the lineage, so a lost
executor recomputes from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import arima, evaluation as ev, features as ft, forest, regression, unit_root
from barwise.operators import strategy as st
from barwise.operators.panel import prepare_panel as build_panel
from barwise.plans.ingest import merge_deliveries_into_bars
from barwise.session import write_table
from barwise.sources.tables import daily_bars, thin_bars

AS_OF = "2025-12-31"
YEARS = 10


def _panel(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return build_panel(daily_bars(spark, base_dir), as_of, YEARS)


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.chronological_split(_panel(spark, base_dir))


def _written_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The split as a table, for jobs that read it more than once."""
    return write_table(_split(spark, base_dir), "model_rows")


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven forest features of the prepared panel where all are present."""
    return ft.select_features(_panel(spark, base_dir))


def chronological_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 80% of each ticker's complete rows train, the rest test."""
    return _split(spark, base_dir).select("ticker", "trade_date", "row_no", "split", "close")


def split_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date span and row count of each ticker's train and test sets."""
    return ft.split_summary(_split(spark, base_dir))


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five previous closes of the same split, with the close as target."""
    return ft.lag_features(_split(spark, base_dir))


def next_close_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven indicators with the next close of the same split as target."""
    return ft.next_close_target(_split(spark, base_dir))


def fit_lag_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and five lag coefficients per ticker."""
    return regression.fit_lag_regression(ft.lag_features(_split(spark, base_dir)))


def predict_lag_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-step regression predictions of every test close."""
    lags = ft.lag_features(_written_split(spark, base_dir))
    return regression.predict_lag_regression(lags, regression.fit_lag_regression(lags))


def training_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample error of the lag regression per ticker."""
    lags = ft.lag_features(_written_split(spark, base_dir))
    return regression.training_fit(lags, regression.fit_lag_regression(lags))


def _forest_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = write_table(ft.next_close_target(_split(spark, base_dir)), "forest_rows")
    trees = write_table(forest.fit_forest(rows), "forests")
    return rows, trees


def fit_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits a 100-tree forest per ticker (kept as a table) and reports its in-sample error."""
    rows, trees = _forest_inputs(spark, base_dir)
    return forest.training_fit(rows, trees)


def forest_training_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample error of every ticker's forest over all its training rows."""
    return fit_forest(spark, base_dir)


def predict_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest predictions of every test row's next close."""
    rows, trees = _forest_inputs(spark, base_dir)
    return forest.forest_predictions(rows, trees)


def forest_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity-decrease importance of the seven features per ticker."""
    _, trees = _forest_inputs(spark, base_dir)
    return forest.importance(trees)


def _train_closes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.training_closes(_split(spark, base_dir))


def adf_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADF statistic and p-value of each ticker's training closes."""
    return unit_root.adf_test(_train_closes(spark, base_dir))


def stationarity_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training closes flagged non-stationary when the ADF p-value exceeds 0.05."""
    return unit_root.stationarity_flag(unit_root.adf_test(_train_closes(spark, base_dir)))


def _arima_fits(spark: SparkSession, base_dir: str) -> DataFrame:
    return arima.fit_arima(_train_closes(spark, base_dir))


def fit_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(5,1,0) by exact likelihood per ticker."""
    return _arima_fits(spark, base_dir).select("ticker", "ar", "sigma2", "loglik", "aic", "n_obs", "status")


def arima_aic(spark: SparkSession, base_dir: str) -> DataFrame:
    """AIC of every successful ARIMA(5,1,0) fit."""
    return (_arima_fits(spark, base_dir).filter(F.col("status") == "ok").select("ticker", "aic", "n_obs"))


def arima_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,1,1) for tickers whose ARIMA(5,1,0) failed."""
    train = ft.training_closes(_written_split(spark, base_dir))
    return (arima.arima_fallback(train, arima.fit_arima(train))
                 .select("ticker", "ar1", "ma1", "sigma2", "aic", "n_obs", "status"))


def forecast_arima_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA(1,1,1) forecasts for tickers whose ARIMA(5,1,0) failed, thinly traded ones included."""
    bars = daily_bars(spark, base_dir).unionByName(thin_bars(spark, base_dir))
    split = write_table(ft.chronological_split(build_panel(bars, AS_OF, YEARS)), "model_rows")
    train = ft.training_closes(split)
    return arima.forecast_fallback(arima.arima_fallback(train, arima.fit_arima(train)), ft.test_rows(split))


def forecast_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    """ARIMA forecasts of every test close from the end of training."""
    split = _written_split(spark, base_dir)
    return arima.forecast_arima(arima.fit_arima(ft.training_closes(split)), ft.test_rows(split))


def arima_predictions(train: DataFrame, steps: DataFrame) -> DataFrame:
    """ARIMA(5,1,0) forecasts, and ARIMA(1,1,1) ones for tickers where that fit fails."""
    fits = write_table(arima.fit_arima(train), "arima_fits")
    return arima.forecast_arima(fits, steps).unionByName(
        arima.forecast_fallback(arima.arima_fallback(train, fits), steps))


def model_predictions(split: DataFrame) -> DataFrame:
    """Test-span predictions of all three models from one set of model rows.

    The model rows, the forests and the predictions are written as tables:
    the three models read the rows independently, and later scoring and
    backtests read the predictions.
    """
    lags = ft.lag_features(split)
    lr = regression.predict_lag_regression(lags, regression.fit_lag_regression(lags))
    rows = write_table(ft.next_close_target(split), "forest_rows")
    trees = write_table(forest.fit_forest(rows), "forests")
    rf = forest.forest_predictions(rows, trees)
    fc = arima_predictions(ft.training_closes(split), ft.test_rows(split))
    return write_table(lr.unionByName(rf).unionByName(fc), "model_predictions")


def compare_fitted_models(split: DataFrame, predictions: DataFrame) -> DataFrame:
    """Metrics and ranks of the three models for every ticker of the split."""
    grid = ev.model_grid(split.select("ticker"))
    return ev.compare_models(grid, ev.forecast_metrics(predictions))


def forecast_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training job end to end: prepare, split, fit the three models, forecast, score and rank."""
    split = _written_split(spark, base_dir)
    return compare_fitted_models(split, model_predictions(split))


def backtest_best_model(split: DataFrame, predictions: DataFrame) -> DataFrame:
    """Backtest each ticker's lowest-MAE model on its predictions, against buy-and-hold."""
    best = ev.best_model_by_mae(compare_fitted_models(split, predictions))
    # Nothing can be bought or valued at a close of zero.
    chosen = ev.best_model_predictions(predictions, best).filter(F.col("actual") > 0)
    return st.run_summary(st.backtest(chosen)).select(
        "ticker", "model", "final_value", "total_return", "num_trades",
        "buy_hold_return", "excess_return", "verdict")


MERGED_AS_OF = "2026-12-31"


def _merged_panel(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    """The prepared panel with all accepted deliveries; it and the rejected files are written."""
    merged = merge_deliveries_into_bars(spark, base_dir)
    return build_panel(merged.drop("file_id"), as_of, YEARS)


def model_selection_backtest(spark: SparkSession, base_dir: str, as_of: str = MERGED_AS_OF) -> DataFrame:
    """The full job: ingest deliveries, merge them into the panel, prepare, fit the
    three models, pick each ticker's lowest-MAE model and backtest it.

    Accepted rows, the quarantine list, the merged panel, the model rows and
    the predictions are all written as tables along the way.
    """
    panel = _merged_panel(spark, base_dir, as_of)
    split = write_table(ft.chronological_split(panel), "model_rows")
    return backtest_best_model(split, model_predictions(split))


def next_close_predictions(rows: DataFrame) -> DataFrame:
    """The close each model expects after a ticker's last row: (ticker, model, date, actual, prediction).

    All rows of the split must be training rows. date and actual are the last
    row's day and close.
    """
    closes = Window.partitionBy("ticker").orderBy("trade_date")
    recent = F.array(*[F.lag("close", k).over(closes) for k in range(ft.LOOKBACK - 1, -1, -1)])
    kept = ["trade_date", "close", "recent", *ft.FOREST_FEATURES]
    last = write_table(rows.withColumn("recent", recent).groupBy("ticker").agg(
        F.max_by(F.struct(*kept), "trade_date").alias("last")).select("ticker", "last.*"), "last_rows")

    lags = ft.lag_features(rows)
    lr = regression.predict_lag_regression(
        last.select("ticker", F.lit("next").alias("split"), "trade_date", F.col("recent").alias("lags"),
                    F.col("close").alias("target")),
        regression.fit_lag_regression(lags), split="next")
    # One row per ticker is asked of each forest, as soon as it has grown; only the answers are kept.
    rf = write_table(forest.latest_predictions(last, forest.fit_forest(ft.next_close_target(rows))), "forest_predictions")
    fc = arima_predictions(ft.training_closes(rows), last.select("ticker", "trade_date", "close", F.lit(1).alias("step")))
    return lr.unionByName(rf).unionByName(fc)


def next_day_forecasts(spark: SparkSession, base_dir: str, as_of: str = MERGED_AS_OF) -> DataFrame:
    """Merge all deliveries, fit every model on each ticker's whole history, and forecast its next close."""
    rows = write_table(ft.chronological_split(_merged_panel(spark, base_dir, as_of), ratio=1.0), "model_rows")
    return st.trade_signals(next_close_predictions(rows)).select(
        "ticker", "model", F.col("date").alias("last_date"), F.col("actual").alias("last_close"), "prediction", "signal")
