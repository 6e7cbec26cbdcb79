-- First and last trading day and distinct trading days per ticker.
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(DISTINCT trade_date) AS n_days
FROM daily_bars GROUP BY ticker
