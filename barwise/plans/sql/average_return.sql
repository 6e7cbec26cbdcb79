-- Mean and count of the non-null daily returns per ticker.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars),
d AS (SELECT ticker, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM r)
SELECT ticker, avg(daily_return) AS avg_return, count(daily_return) AS n_returns
FROM d GROUP BY ticker HAVING count(daily_return) > 0
