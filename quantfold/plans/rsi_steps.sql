-- Close changes per ticker in date order (0 on the first row), numbered from 1.
SELECT ticker, date,
       row_number() OVER w AS rn,
       close - coalesce(lag(close) OVER w, close) AS d
FROM clean_bars
WINDOW w AS (PARTITION BY ticker ORDER BY date)
