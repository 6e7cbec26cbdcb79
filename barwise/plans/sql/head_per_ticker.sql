-- The five earliest rows of every ticker.
WITH bars AS (SELECT DISTINCT ticker, trade_date, open, high, low, close, volume, open_int FROM daily_bars),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS INTEGER) AS row_no FROM bars)
SELECT ticker, row_no, trade_date, open, high, low, close, volume, open_int FROM n WHERE row_no <= 5
