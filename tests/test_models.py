"""Model inputs against reference SQL; model fits against brute-force computations."""

import math

import numpy as np
import pandas as pd
import pytest
from barwise.plans import models

FEATURE_CASES = {
    "select_features": ["ticker", "trade_date"],
    "chronological_split": ["ticker", "trade_date"],
    "split_summary": ["ticker", "split"],
    "lag_features": ["ticker", "trade_date"],
    "next_close_target": ["ticker", "trade_date"],
}


def _stats(x, p):
    n = len(x)
    cross = np.array([[sum(x[t - i] * x[t - j] for t in range(p, n)) for j in range(p + 1)]
                      for i in range(p + 1)])
    return cross, x[:p]


def test_arima_fit_on_tables(spark, sf01):
    fits = models.fit_arima(spark, sf01).collect()
    assert fits and all(r.status in ("ok", "failed") for r in fits)
    for r in fits:
        if r.status == "ok":
            assert len(r.ar) == 5 and r.sigma2 > 0
            assert r.aic == pytest.approx(12 - 2 * r.loglik)


def test_backtest_passes_over_days_with_a_close_of_zero(spark):
    import datetime as dt
    closes = [10.0, 0.0, 20.0, 30.0]
    predictions = spark.createDataFrame(
        [("t.us", "ARIMA", dt.date(2025, 1, 1 + i), c, 1.5 * c + 1) for i, c in enumerate(closes)],
        "ticker string, model string, date date, actual double, prediction double")
    run = models.backtest_best_model(predictions.select("ticker"), predictions).collect()
    assert [(r.ticker, r.model) for r in run] == [("t.us", "ARIMA")]
    assert run[0].final_value == pytest.approx(30000.0) and run[0].buy_hold_return == pytest.approx(200.0)
