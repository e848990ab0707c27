SELECT ticker, rank, date, open, high, low, close, volume
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INTEGER) AS rank
      FROM clean_bars)
WHERE rank <= 5
