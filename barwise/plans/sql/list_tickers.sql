-- Distinct tickers.
SELECT DISTINCT ticker FROM daily_bars
