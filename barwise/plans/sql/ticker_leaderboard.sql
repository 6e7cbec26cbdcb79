-- Every ticker ranked by mean return and by its largest monthly volatility, nulls last, ties by ticker.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars),
d AS (SELECT ticker, strftime(trade_date, '%Y-%m') AS month, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM r),
a AS (SELECT ticker, CASE WHEN count(daily_return) > 0 THEN avg(daily_return) END AS avg_return FROM d GROUP BY ticker),
m AS (SELECT ticker, month, CASE WHEN count(daily_return) >= 2 THEN stddev_samp(daily_return) END AS volatility
      FROM d GROUP BY ticker, month),
v AS (SELECT ticker, max(volatility) AS max_volatility FROM m GROUP BY ticker),
t AS (SELECT a.ticker, a.avg_return, v.max_volatility FROM a JOIN v USING (ticker))
SELECT ticker, avg_return,
  CAST(row_number() OVER (ORDER BY avg_return DESC NULLS LAST, ticker ASC) AS INTEGER) AS return_rank,
  max_volatility,
  CAST(row_number() OVER (ORDER BY max_volatility DESC NULLS LAST, ticker ASC) AS INTEGER) AS volatility_rank
FROM t
