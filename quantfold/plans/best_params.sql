-- pick 'latest': newest start_time among the ticker's parent candidates
SELECT c.ticker, c.run_id,
       TRY_CAST(c.params['best_hidden_size'] AS INTEGER) AS hidden_size,
       TRY_CAST(c.params['best_num_layers'] AS INTEGER) AS num_layers,
       TRY_CAST(c.params['best_lr'] AS DOUBLE) AS lr,
       TRY_CAST(c.params['best_batch_size'] AS INTEGER) AS batch_size,
       max(CASE WHEN m.key = 'best_val_loss' THEN m.value END) AS best_val_loss,
       max(CASE WHEN m.key = 'best_model_mse' THEN m.value END) AS best_model_mse,
       max(CASE WHEN m.key = 'best_model_rmse' THEN m.value END) AS best_model_rmse,
       max(CASE WHEN m.key = 'best_model_mae' THEN m.value END) AS best_model_mae,
       max(CASE WHEN m.key = 'best_model_r2' THEN m.value END) AS best_model_r2
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY start_time DESC, run_id) AS rn
      FROM parent_candidates) c
LEFT JOIN latest_metrics m ON m.run_id = c.run_id
WHERE c.rn = 1
GROUP BY ALL
