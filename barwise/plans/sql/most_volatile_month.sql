-- The ticker-month with the largest non-null return deviation; ties to ticker, then month.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars),
d AS (SELECT ticker, strftime(trade_date, '%Y-%m') AS month, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM r),
m AS (SELECT ticker, month, CASE WHEN count(daily_return) >= 2 THEN stddev_samp(daily_return) END AS volatility
      FROM d GROUP BY ticker, month)
SELECT ticker, month, volatility FROM m WHERE volatility IS NOT NULL
ORDER BY volatility DESC, ticker ASC, month ASC LIMIT 1
