-- The nine features per bar before incomplete rows are removed.
SELECT r.ticker, r.date, r.close,
       isodow(r.date) - 1 AS day_of_week, month(r.date) AS month, r.volume, r.ret,
       CASE WHEN count(r.close) OVER w20 = 20 THEN avg(r.close) OVER w20 END AS ma20,
       CASE WHEN count(r.close) OVER w50 = 50 THEN avg(r.close) OVER w50 END AS ma50,
       CASE WHEN count(r.ret) OVER w20 = 20 THEN stddev_samp(r.ret) OVER w20 END AS volatility,
       s.rsi
FROM returns r JOIN rsi s USING (ticker, date)
WINDOW w20 AS (PARTITION BY r.ticker ORDER BY r.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY r.ticker ORDER BY r.date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
