-- Complete prepared rows numbered by date per ticker; the first floor(n * 0.8) train, the rest test.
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
  open_int FROM p),
kept AS (SELECT * FROM repaired WHERE trade_date > DATE '2015-12-31'),
r AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM kept),
d AS (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1 END AS daily_return,
        coalesce(CASE WHEN close - prev > 0 THEN close - prev ELSE 0.0 END, 0.0) AS gain,
        coalesce(CASE WHEN close - prev < 0 THEN prev - close ELSE 0.0 END, 0.0) AS loss FROM r),
w AS (SELECT *,
        CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma_7,
        CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma_30,
        CASE WHEN count(daily_return) OVER w30 = 30 THEN stddev_samp(daily_return) OVER w30 END AS volatility_30,
        count(*) OVER w14 AS n14, avg(gain) OVER w14 AS g, avg(loss) OVER w14 AS l,
        CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS mu,
        CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd,
        CASE WHEN count(volume) OVER w10 = 10 THEN avg(volume) OVER w10 END AS volume_ma
      FROM d
      WINDOW w7 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             w10 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
             w14 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
             w20 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
             w30 AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)),
panel AS (SELECT ticker, trade_date, open, high, low, close, volume, open_int, daily_return, ma_7, ma_30, volatility_30,
  CASE WHEN n14 < 14 THEN NULL WHEN l > 0 THEN 100.0 - 100.0 / (1.0 + g / l) WHEN g > 0 THEN 100.0 END AS rsi,
  (mu + 2.0 * sd) - (mu - 2.0 * sd) AS bb_width,
  volume_ma, CASE WHEN volume_ma <> 0 THEN volume / volume_ma END AS volume_ratio
FROM w),
complete AS (SELECT * FROM panel WHERE ticker IS NOT NULL AND trade_date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL AND open_int IS NOT NULL AND daily_return IS NOT NULL AND ma_7 IS NOT NULL AND ma_30 IS NOT NULL AND volatility_30 IS NOT NULL AND rsi IS NOT NULL AND bb_width IS NOT NULL AND volume_ma IS NOT NULL AND volume_ratio IS NOT NULL),
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS INTEGER) AS row_no,
                    count(*) OVER (PARTITION BY ticker) AS n_all FROM complete),
split AS (SELECT *, CASE WHEN row_no <= floor(n_all * 0.8) THEN 'train' ELSE 'test' END AS split FROM numbered)
SELECT ticker, trade_date, row_no, split, close FROM split
