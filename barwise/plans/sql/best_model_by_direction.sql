-- Each ticker's model ranked first by direction accuracy.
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
lagged AS (SELECT *, lag(actual) OVER (PARTITION BY ticker, model ORDER BY date) AS prev FROM aligned),
metrics AS (
  SELECT ticker, model, count(*) AS n,
         avg(abs(actual - prediction)) AS mae,
         sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
         100.0 * avg(abs((actual - prediction) / actual)) AS mape,
         coalesce(100.0 * avg(CASE WHEN prev IS NOT NULL THEN
                    CASE WHEN sign(actual - prev) = sign(prediction - prev) THEN 1.0 ELSE 0.0 END END), 0.0)
           AS direction_accuracy
  FROM lagged GROUP BY ticker, model),
models(model, model_order) AS (VALUES ('Linear Regression', 0), ('Random Forest', 1), ('ARIMA', 2)),
grid AS (SELECT t.ticker, m.model, m.model_order FROM (SELECT DISTINCT ticker FROM forecasts) t CROSS JOIN models m),
filled AS (
  SELECT g.ticker, g.model, g.model_order, coalesce(x.n, 0) AS n,
         coalesce(x.mae, 'inf'::DOUBLE) AS mae, coalesce(x.rmse, 'inf'::DOUBLE) AS rmse,
         coalesce(x.mape, 'inf'::DOUBLE) AS mape, coalesce(x.direction_accuracy, 0.0) AS direction_accuracy
  FROM grid g LEFT JOIN metrics x ON x.ticker = g.ticker AND x.model = g.model),
compared AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY mae ASC, model_order) AS INTEGER) AS mae_rank,
         CAST(row_number() OVER (PARTITION BY ticker ORDER BY direction_accuracy DESC, model_order) AS INTEGER) AS direction_rank
  FROM filled)
SELECT ticker, model, direction_accuracy FROM compared WHERE direction_rank = 1
