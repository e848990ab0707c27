SELECT ticker, date, close, CAST(day_of_week AS INTEGER) AS day_of_week,
       CAST(month AS INTEGER) AS month, volume, ret, ma20, ma50, volatility, rsi
FROM features
