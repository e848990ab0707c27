SELECT coalesce(f.ticker, s.ticker) AS ticker,
       CASE WHEN f.ticker IS NOT NULL THEN 'feed_only' ELSE 'catalogue_only' END AS side,
       coalesce(f.bars, 0) AS bars
FROM (SELECT ticker, count(*) AS bars FROM clean_bars GROUP BY ticker) f
FULL OUTER JOIN (SELECT DISTINCT ticker FROM symbols) s ON f.ticker = s.ticker
WHERE f.ticker IS NULL OR s.ticker IS NULL
