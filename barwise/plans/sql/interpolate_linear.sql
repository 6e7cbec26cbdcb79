-- Interior gaps on straight lines by row position; trailing gaps take the last known close.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
n AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS k FROM bars),
p AS (SELECT *,
        max(CASE WHEN close IS NOT NULL THEN k END) OVER (PARTITION BY ticker ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i,
        min(CASE WHEN close IS NOT NULL THEN k END) OVER (PARTITION BY ticker ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS j
      FROM n)
SELECT p.ticker, p.trade_date,
  coalesce(p.close, CASE WHEN p.j > p.i THEN a.close + (b.close - a.close) * (p.k - p.i) / (p.j - p.i) END, a.close) AS close
FROM p LEFT JOIN n a ON a.ticker = p.ticker AND a.k = p.i
       LEFT JOIN n b ON b.ticker = p.ticker AND b.k = p.j
