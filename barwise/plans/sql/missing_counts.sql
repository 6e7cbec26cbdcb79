-- Distinct trading days and nulls per value column for each ticker.
WITH bars AS (SELECT DISTINCT ticker, trade_date, open, high, low, close, volume, open_int FROM daily_bars)
SELECT ticker, count(*) AS n_rows,
  count(*) FILTER (WHERE open IS NULL) AS null_open,
  count(*) FILTER (WHERE high IS NULL) AS null_high,
  count(*) FILTER (WHERE low IS NULL) AS null_low,
  count(*) FILTER (WHERE close IS NULL) AS null_close,
  count(*) FILTER (WHERE volume IS NULL) AS null_volume,
  count(*) FILTER (WHERE open_int IS NULL) AS null_open_int
FROM bars GROUP BY ticker
