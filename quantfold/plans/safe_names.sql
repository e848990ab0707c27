SELECT ticker, safe, count(*) OVER (PARTITION BY safe) > 1 AS collision
FROM (SELECT ticker, replace(replace(ticker, '=', ''), '.', '_') AS safe FROM symbols)
