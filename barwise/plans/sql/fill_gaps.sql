-- Every value column repaired per ticker: straight lines inside gaps by row position,
-- then forward fill, then backward fill. open_int passes through.
WITH bars AS (SELECT DISTINCT ticker, trade_date, open, high, low, close, volume, open_int FROM daily_bars),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS k FROM bars),
p AS (SELECT *,
        max(CASE WHEN open IS NOT NULL THEN k END) OVER up AS i_open, min(CASE WHEN open IS NOT NULL THEN k END) OVER down AS j_open,
        last_value(open IGNORE NULLS) OVER up AS a_open, first_value(open IGNORE NULLS) OVER down AS b_open,
        max(CASE WHEN high IS NOT NULL THEN k END) OVER up AS i_high, min(CASE WHEN high IS NOT NULL THEN k END) OVER down AS j_high,
        last_value(high IGNORE NULLS) OVER up AS a_high, first_value(high IGNORE NULLS) OVER down AS b_high,
        max(CASE WHEN low IS NOT NULL THEN k END) OVER up AS i_low, min(CASE WHEN low IS NOT NULL THEN k END) OVER down AS j_low,
        last_value(low IGNORE NULLS) OVER up AS a_low, first_value(low IGNORE NULLS) OVER down AS b_low,
        max(CASE WHEN close IS NOT NULL THEN k END) OVER up AS i_close, min(CASE WHEN close IS NOT NULL THEN k END) OVER down AS j_close,
        last_value(close IGNORE NULLS) OVER up AS a_close, first_value(close IGNORE NULLS) OVER down AS b_close,
        max(CASE WHEN volume IS NOT NULL THEN k END) OVER up AS i_volume, min(CASE WHEN volume IS NOT NULL THEN k END) OVER down AS j_volume,
        last_value(volume IGNORE NULLS) OVER up AS a_volume, first_value(volume IGNORE NULLS) OVER down AS b_volume
      FROM n
      WINDOW up AS (PARTITION BY ticker ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             down AS (PARTITION BY ticker ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
repaired AS (SELECT ticker, trade_date,
  coalesce(open, CASE WHEN j_open > i_open THEN a_open + (b_open - a_open) * (k - i_open) / (j_open - i_open) END, a_open, b_open) AS open,
  coalesce(high, CASE WHEN j_high > i_high THEN a_high + (b_high - a_high) * (k - i_high) / (j_high - i_high) END, a_high, b_high) AS high,
  coalesce(low, CASE WHEN j_low > i_low THEN a_low + (b_low - a_low) * (k - i_low) / (j_low - i_low) END, a_low, b_low) AS low,
  coalesce(close, CASE WHEN j_close > i_close THEN a_close + (b_close - a_close) * (k - i_close) / (j_close - i_close) END, a_close, b_close) AS close,
  coalesce(volume, CASE WHEN j_volume > i_volume THEN a_volume + (b_volume - a_volume) * (k - i_volume) / (j_volume - i_volume) END, a_volume, b_volume) AS volume,
  open_int FROM p)
SELECT * FROM repaired
