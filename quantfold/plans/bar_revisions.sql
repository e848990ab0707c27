SELECT ticker, date,
       count(DISTINCT close) AS versions,
       count(DISTINCT download_id) AS downloads,
       arg_min(close, (fetched_at, -download_id)) AS first_close,
       arg_max(close, (fetched_at, download_id)) AS final_close,
       max(close) - min(close) AS spread
FROM usable_rows
GROUP BY ticker, date
HAVING count(DISTINCT close) >= 2
