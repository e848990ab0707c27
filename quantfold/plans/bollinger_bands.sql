SELECT ticker, date, close, middle, std20, middle + 2 * std20 AS upper, middle - 2 * std20 AS lower
FROM (SELECT ticker, date, close,
             CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS middle,
             CASE WHEN count(close) OVER w = 20 THEN stddev_samp(close) OVER w END AS std20
      FROM clean_bars
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
