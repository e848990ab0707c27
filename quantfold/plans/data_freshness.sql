-- as of 2024-12-31, bars older than 5 days are stale
SELECT s.ticker, f.last_fetch, b.last_bar,
       datediff('day', CAST(timezone('UTC', f.last_fetch) AS DATE), DATE '2024-12-31') AS fetch_age_days,
       datediff('day', b.last_bar, DATE '2024-12-31') AS bar_age_days,
       b.last_bar IS NULL OR datediff('day', b.last_bar, DATE '2024-12-31') > 5
         OR coalesce(s.delisted_on <= DATE '2024-12-31', false) AS stale
FROM symbols s
LEFT JOIN (SELECT upper(trim(ticker)) AS ticker, max(fetched_at) AS last_fetch
           FROM downloads WHERE status = 'ok' AND NOT auto_adjust
             AND CAST(timezone('UTC', fetched_at) AS DATE) <= DATE '2024-12-31' GROUP BY 1) f ON f.ticker = s.ticker
LEFT JOIN (SELECT ticker, max(date) AS last_bar FROM clean_bars WHERE date <= DATE '2024-12-31' GROUP BY 1) b ON b.ticker = s.ticker
