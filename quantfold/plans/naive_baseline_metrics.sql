SELECT ticker, split, count(*) AS n, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(e * e) / (var_pop(actual) * count(*)) END AS r2
FROM (SELECT ticker, close AS actual, prev - close AS e,
             CASE WHEN i - 60 < floor((n - 60) * 0.9) THEN 'train' ELSE 'validation' END AS split, i
      FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM feature_positions))
WHERE i >= 60
GROUP BY ticker, split
