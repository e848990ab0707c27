-- Simple return against the previous bar of the same series.
SELECT ticker, date, close, volume,
       close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
FROM clean_bars
