-- n = 5 business days after the last feature row of each series with a sequence
SELECT ticker, step,
       CAST(last_date + INTERVAL ((least(w, 4) - w) + step + 2 * floor((least(w, 4) + step) / 5)) DAY AS DATE) AS date
FROM (SELECT ticker, max(date) AS last_date, isodow(max(date)) - 1 AS w
      FROM feature_positions WHERE n > 60 GROUP BY ticker),
     (SELECT CAST(range AS INTEGER) AS step FROM range(1, 6))
