"""Jobs with no exact reference SQL, checked against brute-force computations."""

import math

import numpy as np
import pytest
from barwise.plans import models, panel
from barwise.plans.sql import load_sql
from tests.oracle import run_sql


def test_return_quantiles_respect_the_rank_bound(spark, sf01):
    returns = run_sql(sf01, load_sql("daily_return")).dropna(subset=["daily_return"])
    got = {r.ticker: r for r in panel.return_quantiles_approx(spark, sf01).collect()}
    assert set(got) == set(returns["ticker"])
    for ticker, g in returns.groupby("ticker"):
        values = np.sort(g["daily_return"].to_numpy())
        n = len(values)
        row = got[ticker]
        assert row.n == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = np.flatnonzero(values == v) + 1
            assert len(ranks), (ticker, q, v)
            target = math.ceil(q * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1, (ticker, q)


def test_active_tickers_within_five_percent(spark, odd):
    exact = run_sql(odd, """
        SELECT strftime(trade_date, '%Y-%m') AS month,
               count(DISTINCT CASE WHEN close IS NOT NULL THEN ticker END) AS n
        FROM daily_bars GROUP BY 1""").set_index("month")["n"]
    got = {r.month: r.active_tickers for r in panel.approx_active_tickers_by_month(spark, odd).collect()}
    assert set(got) == set(exact.index)
    for month, n in exact.items():
        if n == 0:
            assert got[month] == 0
        else:
            assert abs(got[month] - n) <= 0.05 * n, month


def test_forecast_comparison_ranks_three_models_per_ticker(spark, sf01):
    table = models.forecast_comparison(spark, sf01).toPandas()
    tickers = set(run_sql(sf01, load_sql("chronological_split"))["ticker"])
    assert set(table["ticker"]) == tickers
    for _, g in table.groupby("ticker"):
        assert sorted(g["model"]) == sorted(["Linear Regression", "Random Forest", "ARIMA"])
        assert sorted(g["mae_rank"]) == [1, 2, 3] and sorted(g["direction_rank"]) == [1, 2, 3]
        best = g.sort_values("mae_rank").iloc[0]
        assert best["mae"] == g["mae"].min()
        assert (g[g["n"] > 0]["mae"] >= 0).all()


def test_model_selection_backtest_is_consistent(spark, sf001):
    rows = models.model_selection_backtest(spark, sf001).toPandas()
    assert len(rows) == rows["ticker"].nunique() > 0
    assert set(rows["model"]) <= {"Linear Regression", "Random Forest", "ARIMA"}
    assert np.allclose(rows["excess_return"], rows["total_return"] - rows["buy_hold_return"])
    assert np.allclose(rows["total_return"], 100 * (rows["final_value"] - 10000) / 10000)
    wins = rows["total_return"] > rows["buy_hold_return"]
    assert (rows.loc[wins, "verdict"] == "outperformance").all()
    assert (rows.loc[~wins, "verdict"] == "underperformance").all()
    assert (rows["num_trades"] >= 0).all() and (rows["final_value"] > 0).all()
