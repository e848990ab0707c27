SELECT ticker, date, close, target
FROM (SELECT ticker, date, close, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS target
      FROM features)
WHERE target IS NOT NULL
