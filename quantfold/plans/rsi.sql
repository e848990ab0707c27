-- Wilder RSI: NULL on the first 13 rows, 100 when smoothed losses are 0.
SELECT ticker, date,
       CASE WHEN rn < 14 THEN NULL
            WHEN down_s = 0 THEN 100.0
            ELSE 100 - 100 / (1 + up_s / down_s) END AS rsi
FROM rsi_smooth
