"""Panel jobs against their reference SQL, on the clean and the odd tables."""

import pytest

from barwise.plans import panel

CASES = {
    "daily_return": ["ticker", "trade_date"],
    "moving_average": ["ticker", "trade_date"],
    "rolling_volatility": ["ticker", "trade_date"],
    "gain_loss": ["ticker", "trade_date"],
    "rsi": ["ticker", "trade_date"],
    "bollinger_bands": ["ticker", "trade_date"],
    "volume_indicators": ["ticker", "trade_date"],
    "missing_counts": ["ticker"],
    "interpolate_linear": ["ticker", "trade_date"],
    "forward_fill": ["ticker", "trade_date"],
    "backward_fill": ["ticker", "trade_date"],
    "fill_gaps": ["ticker", "trade_date"],
    "trailing_years": ["ticker", "trade_date"],
    "list_tickers": ["ticker"],
    "series_summary": ["ticker"],
    "head_per_ticker": ["ticker", "row_no"],
    "head_panel": ["ticker", "trade_date"],
    "prepare_panel": ["ticker", "trade_date"],
    "average_return": ["ticker"],
    "top_average_return": None,
    "monthly_volatility": ["ticker", "month"],
    "most_volatile_month": None,
    "ticker_leaderboard": ["ticker"],
    "panel_exploration": None,
}


def test_select_and_sort_panel(spark, sf01):
    from barwise.operators.panel import select_tickers, sort_panel
    from barwise.sources.tables import daily_bars
    bars = daily_bars(spark, sf01)
    some = [r.ticker for r in bars.select("ticker").distinct().limit(2).collect()]
    picked = sort_panel(select_tickers(bars, some)).collect()
    assert {r.ticker for r in picked} == set(some)
    keys = [(r.ticker, r.trade_date) for r in picked]
    assert keys == sorted(keys)
    assert len(picked) == bars.filter(bars.ticker.isin(some)).count()


def test_a_missing_ticker_lists_all_others(spark, sf001, caplog):
    from barwise.plans import panel
    with caplog.at_level("WARNING"):
        assert panel.select_ticker(spark, sf001, "ZQI100.IDX").count() == 0
    listed = spark.read.parquet(caplog.records[-1].args[1])
    assert sorted(map(tuple, listed.collect())) == sorted(map(tuple, panel.list_tickers(spark, sf001).collect()))
