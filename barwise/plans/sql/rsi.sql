-- 14-row RSI from simple means of gain and loss.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
c AS (SELECT ticker, trade_date, close - lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS change FROM bars),
gl AS (SELECT ticker, trade_date,
         CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
         CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss FROM c),
m AS (SELECT ticker, trade_date, count(*) OVER w AS n, avg(gain) OVER w AS g, avg(loss) OVER w AS l
      FROM gl WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date,
  CASE WHEN n < 14 THEN NULL WHEN l > 0 THEN 100.0 - 100.0 / (1.0 + g / l) WHEN g > 0 THEN 100.0 END AS rsi
FROM m
