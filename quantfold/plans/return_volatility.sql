SELECT ticker, date, volatility, volatility * sqrt(252) AS annualized
FROM (SELECT ticker, date,
             CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS volatility
      FROM returns
      WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
