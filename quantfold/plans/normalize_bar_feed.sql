SELECT download_id, ticker AS raw_ticker, upper(trim(ticker)) AS ticker,
       CAST(timezone('UTC', price_date) AS DATE) AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume
FROM bar_feed
