-- 7- and 30-row trailing means of close, null unless the window is full of known closes.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars)
SELECT ticker, trade_date,
  CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma_7,
  CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma_30
FROM bars
WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
