-- 10-row mean volume and the day's volume relative to it.
WITH bars AS (SELECT DISTINCT ticker, trade_date, volume FROM daily_bars),
m AS (SELECT ticker, trade_date, volume,
        CASE WHEN count(volume) OVER w = 10 THEN avg(volume) OVER w END AS volume_ma
      FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, volume_ma, CASE WHEN volume_ma <> 0 THEN volume / volume_ma END AS volume_ratio FROM m
