SELECT ticker, date, open, high, low, close, volume,
       CASE WHEN close >= open THEN 'green' ELSE 'red' END AS direction
FROM clean_bars
