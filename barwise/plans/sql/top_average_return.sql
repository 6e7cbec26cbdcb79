-- The ticker with the highest mean daily return; ties to the ticker that sorts first.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars),
d AS (SELECT ticker, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM r),
a AS (SELECT ticker, avg(daily_return) AS avg_return FROM d GROUP BY ticker HAVING count(daily_return) > 0)
SELECT ticker, avg_return FROM a ORDER BY avg_return DESC, ticker ASC LIMIT 1
