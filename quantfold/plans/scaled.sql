-- Feature rows min-max scaled per series (range 1 when constant).
SELECT ticker, date,
  (close - min(close) OVER t) / CASE WHEN max(close) OVER t = min(close) OVER t THEN 1 ELSE max(close) OVER t - min(close) OVER t END AS close,
  (day_of_week - min(day_of_week) OVER t) / CASE WHEN max(day_of_week) OVER t = min(day_of_week) OVER t THEN 1 ELSE max(day_of_week) OVER t - min(day_of_week) OVER t END AS day_of_week,
  (month - min(month) OVER t) / CASE WHEN max(month) OVER t = min(month) OVER t THEN 1 ELSE max(month) OVER t - min(month) OVER t END AS month,
  (volume - min(volume) OVER t) / CASE WHEN max(volume) OVER t = min(volume) OVER t THEN 1 ELSE max(volume) OVER t - min(volume) OVER t END AS volume,
  (ret - min(ret) OVER t) / CASE WHEN max(ret) OVER t = min(ret) OVER t THEN 1 ELSE max(ret) OVER t - min(ret) OVER t END AS ret,
  (ma20 - min(ma20) OVER t) / CASE WHEN max(ma20) OVER t = min(ma20) OVER t THEN 1 ELSE max(ma20) OVER t - min(ma20) OVER t END AS ma20,
  (ma50 - min(ma50) OVER t) / CASE WHEN max(ma50) OVER t = min(ma50) OVER t THEN 1 ELSE max(ma50) OVER t - min(ma50) OVER t END AS ma50,
  (volatility - min(volatility) OVER t) / CASE WHEN max(volatility) OVER t = min(volatility) OVER t THEN 1 ELSE max(volatility) OVER t - min(volatility) OVER t END AS volatility,
  (rsi - min(rsi) OVER t) / CASE WHEN max(rsi) OVER t = min(rsi) OVER t THEN 1 ELSE max(rsi) OVER t - min(rsi) OVER t END AS rsi
FROM (SELECT ticker, date, close, CAST(day_of_week AS DOUBLE) AS day_of_week,
             CAST(month AS DOUBLE) AS month, CAST(volume AS DOUBLE) AS volume,
             ret, ma20, ma50, volatility, rsi FROM features)
WINDOW t AS (PARTITION BY ticker)
