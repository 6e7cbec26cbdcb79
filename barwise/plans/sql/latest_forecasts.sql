-- Latest submission per ticker, model and target day; ties to the larger forecast_id; NaN as null.
WITH fc AS (SELECT DISTINCT * FROM forecasts),
latest AS (
  SELECT ticker, model, target_date, forecast_id,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction, made_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, model, target_date
                                     ORDER BY made_at DESC, forecast_id DESC) AS rn FROM fc)
  WHERE rn = 1)
SELECT * FROM latest
