-- Feature rows with their 0-based position i and the row count n of the series.
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS i,
       count(*) OVER (PARTITION BY ticker) AS n
FROM features
