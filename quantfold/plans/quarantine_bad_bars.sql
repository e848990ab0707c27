SELECT download_id, price_date, min(ticker) AS ticker, min(reason) AS reason, count(*) AS copies
FROM checked_feed
WHERE reason IS NOT NULL
GROUP BY download_id, price_date
