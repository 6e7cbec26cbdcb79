"""Hand-worked cases for the metrics and the strategy."""

import datetime as dt

import pytest

from barwise.operators import evaluation as ev


def _preds(spark, actual, prediction, ticker="t.us", model="ARIMA"):
    start = dt.date(2025, 1, 1)
    rows = [(ticker, model, start + dt.timedelta(days=i), float(a), float(p))
            for i, (a, p) in enumerate(zip(actual, prediction))]
    return spark.createDataFrame(rows, "ticker string, model string, date date, actual double, prediction double")


def test_metrics_example(spark):
    df = _preds(spark, [100, 102, 101, 101], [101, 101, 103, 101])
    row = ev.forecast_metrics(df).collect()[0]
    assert row.n == 4
    assert row.mae == pytest.approx(1.0)
    assert row.rmse == pytest.approx(1.224745, abs=1e-6)
    assert row.mape == pytest.approx(0.990148, abs=1e-6)
    assert row.direction_accuracy == pytest.approx(66.6667, abs=1e-4)


def test_single_prediction_scores_zero_direction(spark):
    row = ev.forecast_metrics(_preds(spark, [100], [101])).collect()[0]
    assert row.direction_accuracy == 0.0


def test_all_failed_models_pick_linear_regression(spark):
    tickers = spark.createDataFrame([("x.us",)], "ticker string")
    empty = _preds(spark, [], [])
    grid = ev.model_grid(tickers)
    best = ev.best_model_by_mae(ev.compare_models(grid, ev.forecast_metrics(empty))).collect()
    assert [(r.model, r.mae) for r in best] == [("Linear Regression", float("inf"))]
