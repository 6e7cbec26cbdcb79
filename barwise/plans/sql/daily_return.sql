-- Close-to-close return per ticker; null on the first row, null closes or a zero previous close.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars)
SELECT ticker, trade_date, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return FROM r
