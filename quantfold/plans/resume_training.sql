SELECT s.ticker,
       CASE WHEN coalesce(p.finished_parents, 0) > 0 THEN 'skip' ELSE 'train' END AS action,
       coalesce(p.finished_parents, 0) AS finished_parents,
       p.last_finished_at,
       coalesce(p.stale_running, 0) AS stale_running
FROM symbols s
LEFT JOIN (
  SELECT tags['stock_ticker'] AS ticker,
         count_if(status = 'FINISHED' AND params['best_hidden_size'] IS NOT NULL) AS finished_parents,
         max(CASE WHEN status = 'FINISHED' AND params['best_hidden_size'] IS NOT NULL THEN end_time END) AS last_finished_at,
         count_if(status = 'RUNNING') AS stale_running
  FROM runs
  WHERE parent_run_id IS NULL AND tags['run_type'] = 'parent' AND experiment <> 'Default'
  GROUP BY 1) p ON p.ticker = s.ticker
