-- Non-null latest predictions paired with the positive close of the predicted day.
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
  WHERE l.prediction IS NOT NULL AND b.close IS NOT NULL AND b.close > 0)
SELECT * FROM aligned
