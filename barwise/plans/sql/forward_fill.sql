-- Close, or the latest earlier known close of the ticker.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars)
SELECT ticker, trade_date,
  coalesce(close, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS close
FROM bars
