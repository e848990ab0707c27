-- period 'max' ending 2024-12-31
SELECT ticker, date, open, high, low, close, adj_close, volume
FROM clean_bars
WHERE date <= DATE '2024-12-31'
