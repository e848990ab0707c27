-- Scaled rows mapped back with the series' scalers: equals the features, constant columns as lo.
SELECT ticker, date,
  close * CASE WHEN max(f_close) OVER t = min(f_close) OVER t THEN 1 ELSE max(f_close) OVER t - min(f_close) OVER t END + min(f_close) OVER t AS close,
  day_of_week * CASE WHEN max(f_dow) OVER t = min(f_dow) OVER t THEN 1 ELSE max(f_dow) OVER t - min(f_dow) OVER t END + min(f_dow) OVER t AS day_of_week,
  month * CASE WHEN max(f_month) OVER t = min(f_month) OVER t THEN 1 ELSE max(f_month) OVER t - min(f_month) OVER t END + min(f_month) OVER t AS month,
  volume * CASE WHEN max(f_volume) OVER t = min(f_volume) OVER t THEN 1 ELSE max(f_volume) OVER t - min(f_volume) OVER t END + min(f_volume) OVER t AS volume,
  ret * CASE WHEN max(f_ret) OVER t = min(f_ret) OVER t THEN 1 ELSE max(f_ret) OVER t - min(f_ret) OVER t END + min(f_ret) OVER t AS ret,
  ma20 * CASE WHEN max(f_ma20) OVER t = min(f_ma20) OVER t THEN 1 ELSE max(f_ma20) OVER t - min(f_ma20) OVER t END + min(f_ma20) OVER t AS ma20,
  ma50 * CASE WHEN max(f_ma50) OVER t = min(f_ma50) OVER t THEN 1 ELSE max(f_ma50) OVER t - min(f_ma50) OVER t END + min(f_ma50) OVER t AS ma50,
  volatility * CASE WHEN max(f_vol) OVER t = min(f_vol) OVER t THEN 1 ELSE max(f_vol) OVER t - min(f_vol) OVER t END + min(f_vol) OVER t AS volatility,
  rsi * CASE WHEN max(f_rsi) OVER t = min(f_rsi) OVER t THEN 1 ELSE max(f_rsi) OVER t - min(f_rsi) OVER t END + min(f_rsi) OVER t AS rsi
FROM (SELECT s.*, f.close AS f_close, CAST(f.day_of_week AS DOUBLE) AS f_dow,
             CAST(f.month AS DOUBLE) AS f_month, CAST(f.volume AS DOUBLE) AS f_volume,
             f.ret AS f_ret, f.ma20 AS f_ma20, f.ma50 AS f_ma50, f.volatility AS f_vol,
             f.rsi AS f_rsi
      FROM scaled s JOIN features f USING (ticker, date))
WINDOW t AS (PARTITION BY ticker)
