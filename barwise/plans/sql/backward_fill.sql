-- Close, or the earliest later known close of the ticker.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars)
SELECT ticker, trade_date,
  coalesce(close, first_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS close
FROM bars
