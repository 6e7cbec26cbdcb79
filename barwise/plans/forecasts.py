"""Jobs over submitted forecasts: alignment, scoring, model choice and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import evaluation as ev
from barwise.operators import strategy as st
from barwise.sources.tables import daily_bars, forecasts

SUMMARY_COLUMNS = ["ticker", "model", "final_value", "total_return", "num_trades"]
EXCESS_COLUMNS = ["ticker", "model", "total_return", "buy_hold_return", "excess_return", "verdict"]
BEST_BACKTEST_COLUMNS = ["ticker", "model", "final_value", "total_return", "num_trades",
                         "buy_hold_return", "excess_return", "verdict"]


def _aligned(spark: SparkSession, base_dir: str) -> DataFrame:
    submitted = forecasts(spark, base_dir)
    # Literal bounds let the scan of the bars skip all years without forecasts.
    first, last = submitted.agg(F.min("target_date"), F.max("target_date")).first()
    bars = daily_bars(spark, base_dir).filter(F.col("trade_date").between(F.lit(first), F.lit(last)))
    return ev.align_forecasts(ev.latest_forecasts(submitted), ev.known_closes(bars))


def _comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    grid = ev.model_grid(forecasts(spark, base_dir))
    return ev.compare_models(grid, ev.forecast_metrics(_aligned(spark, base_dir)))


def latest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest submitted prediction per ticker, model and target day."""
    return ev.latest_forecasts(forecasts(spark, base_dir))


def align_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest predictions paired with the actual close of the predicted day."""
    return _aligned(spark, base_dir)


def forecast_error_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, RMSE, MAPE and direction accuracy per ticker and model."""
    return ev.forecast_metrics(_aligned(spark, base_dir))


def failed_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure scores for models with no usable prediction for a ticker."""
    grid = ev.model_grid(forecasts(spark, base_dir))
    return ev.failed_model_metrics(grid, _aligned(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three models per ticker with metrics and ranks by MAE and by direction."""
    return _comparison(spark, base_dir)


def best_model_by_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's lowest-MAE model."""
    return ev.best_model_by_mae(_comparison(spark, base_dir))


def best_model_by_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's model with the highest direction accuracy."""
    return ev.best_model_by_direction(_comparison(spark, base_dir))


def best_model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned predictions of each ticker's lowest-MAE model."""
    aligned = _aligned(spark, base_dir)
    grid = ev.model_grid(forecasts(spark, base_dir))
    best = ev.best_model_by_mae(ev.compare_models(grid, ev.forecast_metrics(aligned)))
    return ev.best_model_predictions(aligned, best)


def trade_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy, sell or hold for each aligned prediction."""
    return st.trade_signals(_aligned(spark, base_dir)).select("ticker", "model", "date", "signal")


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-or-cash position on every aligned day."""
    held = st.positions(st.trade_signals(_aligned(spark, base_dir)))
    return held.select("ticker", "model", "date", "position")


def equity_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strategy portfolio value on every aligned day, from 10,000."""
    return st.backtest(_aligned(spark, base_dir)).select("ticker", "model", "date", "position", "equity")


def trade_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buy and sell with price and shares or capital."""
    return st.trade_ledger(st.backtest(_aligned(spark, base_dir)))


def backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final value, percent return and trade count per ticker and model."""
    return st.run_summary(st.backtest(_aligned(spark, base_dir))).select(*SUMMARY_COLUMNS)


def buy_and_hold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buy-and-hold percent return over the strategy's days."""
    return (st.run_summary(st.backtest(_aligned(spark, base_dir)))
              .select("ticker", "model", "buy_hold_return"))


def excess_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strategy return against buy-and-hold, with a verdict."""
    return st.run_summary(st.backtest(_aligned(spark, base_dir))).select(*EXCESS_COLUMNS)


def first_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five trades of each ticker and model."""
    return st.first_trades(st.trade_ledger(st.backtest(_aligned(spark, base_dir))))


def best_model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backtest of each ticker's lowest-MAE model against buy-and-hold."""
    summary = st.run_summary(st.backtest(best_model_predictions(spark, base_dir)))
    return summary.select(*BEST_BACKTEST_COLUMNS)


def strategy_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily value of one portfolio that trades each ticker's lowest-MAE model, against buy-and-hold."""
    return st.portfolio(st.backtest(best_model_predictions(spark, base_dir)))
