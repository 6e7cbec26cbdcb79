"""Plans that must stay lean: one exchange per series, and scans that read only the days needed."""

import pytest

from barwise.plans import forecasts, panel


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [panel.moving_average, panel.rsi, panel.fill_gaps])
def test_series_jobs_shuffle_once(spark, sf001, job):
    assert plan(job(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_bars_are_read_for_forecast_days_only(spark, sf001):
    text = plan(forecasts.align_forecasts(spark, sf001))
    assert "GreaterThanOrEqual(trade_date" in text and "LessThanOrEqual(trade_date" in text
