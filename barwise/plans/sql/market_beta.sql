-- Beta and correlation of each ticker's daily returns with the market index, over the days both have.
WITH bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
r AS (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM bars),
returns AS (SELECT ticker, trade_date, close / prev - 1 AS ret FROM r WHERE prev <> 0 AND close IS NOT NULL),
pairs AS (SELECT a.ticker, a.ret AS own, i.ret AS market
          FROM returns a JOIN returns i ON i.trade_date = a.trade_date AND i.ticker = 'zqi100.idx')
SELECT ticker, count(*) AS n,
       CASE WHEN min(market) <> max(market) THEN covar_pop(own, market) / var_pop(market) END AS beta,
       CASE WHEN min(market) <> max(market) AND min(own) <> max(own) THEN corr(own, market) END AS correlation
FROM pairs GROUP BY ticker HAVING count(*) > 1
