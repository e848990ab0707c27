-- as of 2024-12-31; every lacking day is listed, then neighbours are joined to gaps
WITH held AS (SELECT s.exchange, c.ticker, c.date FROM clean_bars c JOIN symbols s ON s.ticker = c.ticker),
days AS (SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS k
         FROM (SELECT DISTINCT exchange, date FROM held)),
spans AS (SELECT s.ticker, s.exchange, min(h.date) AS lo, least(DATE '2024-12-31', coalesce(any_value(s.delisted_on), DATE '2024-12-31')) AS hi
          FROM symbols s JOIN held h ON h.ticker = s.ticker GROUP BY ALL),
lacking AS (
  SELECT p.ticker, d.date, d.k - row_number() OVER (PARTITION BY p.ticker ORDER BY d.date) AS gap,
         EXISTS (SELECT 1 FROM checked_feed f
                 WHERE upper(trim(f.ticker)) = p.ticker AND CAST(timezone('UTC', f.price_date) AS DATE) = d.date
                   AND f.status = 'ok' AND NOT f.auto_adjust) AS rejected
  FROM spans p JOIN days d ON d.exchange = p.exchange AND d.date BETWEEN p.lo AND p.hi
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.ticker = p.ticker AND h.date = d.date)),
gaps AS (SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*) AS days, count(*) FILTER (rejected) AS rejected_days
         FROM lacking GROUP BY ticker, gap)
SELECT *, CASE WHEN from_date > DATE '2024-12-31' - INTERVAL 1 MONTH THEN '1mo'
               WHEN from_date > DATE '2024-12-31' - INTERVAL 12 MONTH THEN '1y'
               WHEN from_date > DATE '2024-12-31' - INTERVAL 60 MONTH THEN '5y'
               WHEN from_date > DATE '2024-12-31' - INTERVAL 240 MONTH THEN '20y' ELSE 'max' END AS period
FROM gaps
