"""Jobs on the whole portfolio, on next-day forecasts and on restated days, against brute force."""

import datetime as dt

import numpy as np
import pytest
from barwise.plans import forecasts, models, panel
from barwise.plans.sql import load_sql
from tests.oracle import assert_same_rows, run_sql


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_market_beta_matches_sql(spark, sf01):
    assert_same_rows(panel.market_beta(spark, sf01), run_sql(sf01, load_sql("market_beta")), ["ticker"], rel=1e-7)


def test_portfolio_ends_with_the_final_values(spark, sf01):
    last = forecasts.strategy_portfolio(spark, sf01).orderBy("date").collect()[-1]
    final = forecasts.best_model_backtest(spark, sf01).agg({"final_value": "sum"}).first()[0]
    assert last.value == pytest.approx(final)


def test_thin_tickers_get_fallback_forecasts(spark, sf01):
    rows = models.forecast_arima_fallback(spark, sf01).toPandas()
    assert not rows.duplicated(["ticker", "date"]).any()
    assert np.isfinite(rows["prediction"]).all()


def test_next_day_forecasts(spark, sf001):
    rows = models.next_day_forecasts(spark, sf001).toPandas()
    assert not rows.duplicated(["ticker", "model"]).any() and len(rows)
    up, down = rows["prediction"] > 1.01 * rows["last_close"], rows["prediction"] < 0.99 * rows["last_close"]
    assert (rows["signal"][up] == 1).all() and (rows["signal"][down] == 0).all()
    assert rows["signal"][~up & ~down].isna().all()
