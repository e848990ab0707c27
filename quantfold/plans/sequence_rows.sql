-- One row per sequence (target row i >= 60) with its chronological split.
SELECT ticker, date, i - 60 AS idx,
       CASE WHEN i - 60 < floor((n - 60) * 0.9) THEN 'train' ELSE 'validation' END AS split
FROM feature_positions
WHERE i >= 60
