-- Non-negative gain and loss of each close-to-close change; 0 when the change is unknown.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
c AS (SELECT ticker, trade_date, close - lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS change FROM bars)
SELECT ticker, trade_date,
  coalesce(CASE WHEN change > 0 THEN change ELSE 0.0 END, 0.0) AS gain,
  coalesce(CASE WHEN change < 0 THEN -change ELSE 0.0 END, 0.0) AS loss
FROM c
