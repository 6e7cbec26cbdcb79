-- Return count and sample deviation per ticker and yyyy-MM month.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars),
d AS (SELECT ticker, strftime(trade_date, '%Y-%m') AS month, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM r)
SELECT ticker, month, count(daily_return) AS n_returns,
  CASE WHEN count(daily_return) >= 2 THEN stddev_samp(daily_return) END AS volatility
FROM d GROUP BY ticker, month
