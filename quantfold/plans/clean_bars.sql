-- Newest valid fetch per ticker and trading date; ties to the larger download id.
SELECT ticker, date, open, high, low, close, adj_close, volume, download_id, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY fetched_at DESC, download_id DESC, price_date DESC) AS rn
  FROM usable_rows)
WHERE rn = 1
