SELECT ticker, date, close, ret, ma20, ma50, volatility, rsi
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM features)
WHERE rn = 1
