SELECT ticker, bucket, lo + (bucket - 1) * ((hi - lo) / 50.0) AS "left",
       lo + bucket * ((hi - lo) / 50.0) AS "right", count(*) AS count
FROM (SELECT ticker, lo, hi,
             CAST(CASE WHEN hi = lo THEN 1
                  ELSE least(floor((ret - lo) / ((hi - lo) / 50.0)) + 1, 50) END AS INTEGER) AS bucket
      FROM (SELECT ticker, ret, min(ret) OVER (PARTITION BY ticker) AS lo,
                   max(ret) OVER (PARTITION BY ticker) AS hi
            FROM returns WHERE ret IS NOT NULL))
GROUP BY ticker, bucket, lo, hi
