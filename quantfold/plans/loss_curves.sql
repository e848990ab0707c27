SELECT run_id, step,
       arg_max(CASE WHEN key = 'train_loss' THEN value END, CASE WHEN key = 'train_loss' THEN (ts, value) END) AS train_loss,
       arg_max(CASE WHEN key = 'val_loss' THEN value END, CASE WHEN key = 'val_loss' THEN (ts, value) END) AS val_loss
FROM run_metrics
WHERE key IN ('train_loss', 'val_loss')
GROUP BY run_id, step
