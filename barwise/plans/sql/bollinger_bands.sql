-- 20-row mean plus and minus two sample deviations of close, and the width between them.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
m AS (SELECT ticker, trade_date,
        CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mu,
        CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS sd
      FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT ticker, trade_date, mu + 2.0 * sd AS bb_upper, mu - 2.0 * sd AS bb_lower,
       (mu + 2.0 * sd) - (mu - 2.0 * sd) AS bb_width
FROM m
