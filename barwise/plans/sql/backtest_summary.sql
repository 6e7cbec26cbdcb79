-- Final value, percent return and trade count per ticker and model.
WITH fc AS (SELECT DISTINCT * FROM forecasts),
latest AS (
  SELECT ticker, model, target_date, forecast_id,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction, made_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, model, target_date
                                     ORDER BY made_at DESC, forecast_id DESC) AS rn FROM fc)
  WHERE rn = 1),
bars AS (SELECT DISTINCT ticker, trade_date, close FROM daily_bars),
aligned AS (
  SELECT l.ticker, l.model, l.target_date AS date, b.close AS actual, l.prediction
  FROM latest l JOIN bars b ON b.ticker = l.ticker AND b.trade_date = l.target_date
  WHERE l.prediction IS NOT NULL AND b.close IS NOT NULL AND b.close > 0),
sig AS (SELECT *, CAST(CASE WHEN prediction > 1.01 * actual THEN 1 WHEN prediction < 0.99 * actual THEN 0 END AS INTEGER) AS signal
        FROM aligned),
pos AS (SELECT *, CAST(coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY ticker, model ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS position FROM sig),
gr AS (SELECT *, CASE WHEN lag(position) OVER w = 1 THEN actual / lag(actual) OVER w ELSE 1.0 END AS growth,
              position <> coalesce(lag(position) OVER w, 0) AS changed
       FROM pos WINDOW w AS (PARTITION BY ticker, model ORDER BY date)),
curve AS (SELECT *, 10000.0 * product(growth) OVER (PARTITION BY ticker, model ORDER BY date
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity FROM gr),
summary AS (
  SELECT ticker, model, arg_max(equity, date) AS final_value,
         100.0 * (arg_max(equity, date) - 10000.0) / 10000.0 AS total_return,
         count(*) FILTER (WHERE changed) AS num_trades,
         100.0 * (arg_max(actual, date) / arg_min(actual, date) - 1.0) AS buy_hold_return
  FROM curve GROUP BY ticker, model),
excess AS (SELECT *, total_return - buy_hold_return AS excess_return,
                  CASE WHEN total_return > buy_hold_return THEN 'outperformance' ELSE 'underperformance' END AS verdict
           FROM summary),
ledger AS (
  SELECT ticker, model, date, CASE WHEN position = 1 THEN 'BUY' ELSE 'SELL' END AS action, actual AS price,
         CASE WHEN position = 1 THEN equity / actual END AS shares, CASE WHEN position = 0 THEN equity END AS capital
  FROM curve WHERE changed)
SELECT ticker, model, final_value, total_return, num_trades FROM summary
