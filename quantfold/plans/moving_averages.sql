SELECT ticker, date,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma50
FROM clean_bars
WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
