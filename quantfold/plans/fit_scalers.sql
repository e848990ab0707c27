SELECT ticker, "column", min(value) AS lo, max(value) AS hi
FROM (SELECT ticker, close, CAST(day_of_week AS DOUBLE) AS day_of_week,
             CAST(month AS DOUBLE) AS month, CAST(volume AS DOUBLE) AS volume,
             ret, ma20, ma50, volatility, rsi FROM features)
UNPIVOT (value FOR "column" IN (close, day_of_week, month, volume, ret, ma20, ma50, volatility, rsi))
GROUP BY ticker, "column"
