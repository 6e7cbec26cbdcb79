"""The unit-root test from sums, against one regression after another on the whole series."""

import math

import numpy as np
import pytest

from barwise.operators import features as ft
from barwise.operators import unit_root
from barwise.plans import models


def regression(closes, lags, skipped):
    """(rest, statistic) of the changes after the first ``skipped`` on level, earlier changes and a constant."""
    changes = np.diff(closes)
    columns = [closes[skipped:-1], np.ones(len(changes) - skipped)]
    columns += [changes[skipped - i:len(changes) - i] for i in range(1, lags + 1)]
    x, y = np.column_stack(columns), changes[skipped:]
    found, *_ = np.linalg.lstsq(x, y, rcond=None)
    rest = float(((y - x @ found) ** 2).sum())
    spread = np.linalg.inv(x.T @ x)[0, 0] * rest / (len(y) - lags - 2)
    return rest, float(found[0] / math.sqrt(spread))


def plain_test(closes):
    n = len(closes)
    most = min(n // 2 - 2, math.ceil(12 * (n / 100) ** 0.25))
    days = n - 1 - most
    aic = [days * math.log(regression(closes, lags, most)[0] / days) + 2 * lags for lags in range(most + 1)]
    lags = int(np.argmin(aic))
    return lags, regression(closes, lags, lags)[1]


def test_query_equals_plain_regressions(spark, sf01):
    closes = ft.training_closes(models._split(spark, sf01)).toPandas()
    found = {r["ticker"]: r for r in models.adf_test(spark, sf01).collect()}
    assert set(found) == set(closes["ticker"])
    tested = 0
    for ticker, rows in closes.groupby("ticker"):
        row, series = found[ticker], rows.sort_values("t")["close"].to_numpy()
        assert row["n_closes"] == len(series)
        if row["adf_stat"] is None:
            continue
        lags, stat = plain_test(series)
        assert (row["used_lag"], row["n_obs"]) == (lags, len(series) - 1 - lags)
        assert row["adf_stat"] == pytest.approx(stat, rel=1e-5)
        tested += 1
    assert tested > len(found) / 2


def test_flags_stand_on_both_sides_of_the_level(spark):
    rng = np.random.default_rng(3)
    series = {"walk": np.cumsum(rng.normal(size=500)) + 100, "noise": rng.normal(size=500) + 100, "still": np.full(500, 7.0),
              "steady": np.arange(500) * 0.5, "young": rng.normal(size=3)}
    train = spark.createDataFrame([(k, t, float(x)) for k, v in series.items() for t, x in enumerate(v, 1)], "ticker string, t int, close double")
    tested = unit_root.adf_test(train)
    p = {r["ticker"]: r["p_value"] for r in tested.collect()}
    assert p["walk"] > 0.05 > p["noise"]
    flags = {r["ticker"]: r["non_stationary"] for r in unit_root.stationarity_flag(tested).collect()}
    assert flags == {"walk": True, "noise": False, "still": None, "steady": None, "young": None}


def test_p_values_at_critical_values():
    assert unit_root.p_value(-3.43) == pytest.approx(0.010, abs=2e-3)
    assert unit_root.p_value(-2.86) == pytest.approx(0.050, abs=3e-3)
    assert unit_root.p_value(-2.57) == pytest.approx(0.099, abs=3e-3)
