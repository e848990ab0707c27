-- The served search per ticker: lowest best_val_loss (NULL last), newest, run id.
SELECT ticker, experiment, run_id, status, best_val_loss, start_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker
                               ORDER BY best_val_loss ASC NULLS LAST, start_time DESC, run_id) AS rn
  FROM parent_candidates)
WHERE rn = 1
