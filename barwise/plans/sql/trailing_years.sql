-- Bars strictly after 2015-12-31 (2025-12-31 minus ten years), values unchanged.
SELECT DISTINCT ticker, trade_date, open, high, low, close, volume, open_int
FROM daily_bars WHERE trade_date > DATE '2015-12-31'
