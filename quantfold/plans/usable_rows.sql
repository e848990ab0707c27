-- Valid rows of ok, unadjusted downloads with normalized ticker and UTC date.
SELECT upper(trim(ticker)) AS ticker, CAST(timezone('UTC', price_date) AS DATE) AS date,
       price_date, open, high, low, close, adj_close, volume, download_id, fetched_at
FROM checked_feed
WHERE reason IS NULL AND status = 'ok' AND NOT auto_adjust
