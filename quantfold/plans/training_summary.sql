SELECT s.ticker,
       CASE WHEN t.trial_run_id IS NOT NULL THEN 'OK' ELSE 'FAILED' END AS status,
       t.trial_run_id,
       (SELECT value FROM latest_metrics m WHERE m.run_id = t.trial_run_id AND m.key = 'train_loss') AS last_train_loss,
       (SELECT value FROM latest_metrics m WHERE m.run_id = t.trial_run_id AND m.key = 'val_loss') AS last_val_loss
FROM symbols s
LEFT JOIN best_parent p ON p.ticker = s.ticker
LEFT JOIN best_trials t ON t.parent_run_id = p.run_id
