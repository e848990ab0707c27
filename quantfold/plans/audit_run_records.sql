-- Each rule names a run type, a status it is limited to, and an item.
WITH rules(run_type, only_status, kind, names) AS (VALUES
  ('parent', NULL, 'tag', ['stock_ticker', 'stock_name']),
  ('trial', NULL, 'tag', ['stock_ticker', 'stock_name']),
  ('parent', NULL, 'param', ['n_trials', 'window_size', 'period']),
  ('parent', 'FINISHED', 'param', ['best_hidden_size', 'best_num_layers', 'best_lr', 'best_batch_size']),
  ('parent', 'FINISHED', 'tag', ['best_trial_number']),
  ('parent', 'FINISHED', 'metric', ['best_val_loss', 'best_model_mse', 'best_model_rmse', 'best_model_mae', 'best_model_r2']),
  ('parent', 'FINISHED', 'model', ['best_model']),
  ('trial', NULL, 'param', ['hidden_size', 'num_layers', 'lr', 'batch_size', 'epochs', 'window_size']),
  ('trial', NULL, 'run', ['parent']),
  ('trial', 'FINISHED', 'metric', ['train_loss', 'val_loss', 'final_mse', 'final_rmse', 'final_mae', 'final_r2'])),
items AS (SELECT run_type, only_status, kind, unnest(names) AS name FROM rules),
due AS (
  SELECT r.*, i.kind, i.name
  FROM runs r JOIN items i ON r.tags['run_type'] = i.run_type AND (i.only_status IS NULL OR r.status = i.only_status))
SELECT run_id, tags['stock_ticker'] AS ticker, kind, name
FROM due d
WHERE CASE kind
  WHEN 'tag' THEN tags[name] IS NULL
  WHEN 'param' THEN params[name] IS NULL
  WHEN 'model' THEN NOT EXISTS (SELECT 1 FROM model_store m WHERE m.run_id = d.run_id AND m.artifact_path = d.name)
  WHEN 'run' THEN NOT EXISTS (SELECT 1 FROM runs p WHERE p.run_id = d.parent_run_id AND p.tags['run_type'] = 'parent')
  ELSE (SELECT count(DISTINCT step) FROM run_metrics m
        WHERE m.run_id = d.run_id AND m.key = d.name AND (d.name NOT LIKE '%\_loss' ESCAPE '\' OR d.name = 'best_val_loss' OR step BETWEEN 0 AND 9))
       < CASE WHEN d.name IN ('train_loss', 'val_loss') THEN 10 ELSE 1 END
END
