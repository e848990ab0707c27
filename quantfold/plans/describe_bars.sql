SELECT ticker, "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM (SELECT ticker, open, high, low, close, CAST(volume AS DOUBLE) AS volume FROM clean_bars)
UNPIVOT (value FOR "column" IN (open, high, low, close, volume))
WHERE value IS NOT NULL
GROUP BY ticker, "column"
