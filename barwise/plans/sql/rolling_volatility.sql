-- Sample deviation of the last 30 daily returns, null unless all 30 are known.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars),
d AS (SELECT ticker, trade_date, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM r)
SELECT ticker, trade_date,
  CASE WHEN count(daily_return) OVER w = 30 THEN stddev_samp(daily_return) OVER w END AS volatility_30
FROM d WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
