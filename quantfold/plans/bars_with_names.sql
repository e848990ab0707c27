SELECT l.ticker, s.name, s.ticker IS NOT NULL AS in_catalogue, l.date, l.close, l.rsi
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM features) l
LEFT JOIN symbols s ON s.ticker = l.ticker
WHERE l.rn = 1
