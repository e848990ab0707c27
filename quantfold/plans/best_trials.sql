-- Per search, the finished trial with the lowest last-epoch val_loss.
SELECT parent_run_id, ticker, trial_run_id, trial_number, objective,
       hidden_size, num_layers, lr, batch_size
FROM (
  SELECT r.parent_run_id, r.tags['stock_ticker'] AS ticker, r.run_id AS trial_run_id,
         TRY_CAST(regexp_extract(r.run_name, '^trial_(\d+)$', 1) AS INTEGER) AS trial_number,
         m.value AS objective,
         TRY_CAST(r.params['hidden_size'] AS INTEGER) AS hidden_size,
         TRY_CAST(r.params['num_layers'] AS INTEGER) AS num_layers,
         TRY_CAST(r.params['lr'] AS DOUBLE) AS lr,
         TRY_CAST(r.params['batch_size'] AS INTEGER) AS batch_size,
         row_number() OVER (PARTITION BY r.parent_run_id
                            ORDER BY m.value, TRY_CAST(regexp_extract(r.run_name, '^trial_(\d+)$', 1) AS INTEGER) NULLS LAST,
                                     r.run_id) AS rn
  FROM runs r
  JOIN latest_metrics m ON m.run_id = r.run_id AND m.key = 'val_loss'
  WHERE r.tags['run_type'] = 'trial' AND r.status = 'FINISHED' AND r.parent_run_id IS NOT NULL
    AND m.value IS NOT NULL AND NOT isnan(m.value))
WHERE rn = 1
