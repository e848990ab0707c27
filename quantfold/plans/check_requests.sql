SELECT q.request_id, q.ticker, q.n_days,
       CASE WHEN s.ticker IS NULL THEN 'unknown_ticker'
            WHEN q.n_days > 40 THEN 'too_large'
            WHEN q.n_days IS NULL OR q.n_days < 1 THEN 'too_small'
            WHEN q.n_days >= 30 THEN 'ok_low_reliability'
            ELSE 'ok' END AS status
FROM forecast_requests q
LEFT JOIN (SELECT DISTINCT ticker FROM symbols) s ON s.ticker = q.ticker
WHERE q.endpoint = 'predict'
