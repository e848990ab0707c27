SELECT r.run_id, r.experiment, r.parent_run_id, r.run_name, r.status,
       r.tags['run_type'] AS run_type, r.tags['stock_ticker'] AS ticker,
       r.start_time, r.end_time,
       (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS seconds,
       r.params,
       max(CASE WHEN m.key = 'train_loss' THEN m.value END) AS train_loss,
       max(CASE WHEN m.key = 'val_loss' THEN m.value END) AS val_loss,
       max(CASE WHEN m.key = 'final_mse' THEN m.value END) AS final_mse,
       max(CASE WHEN m.key = 'final_rmse' THEN m.value END) AS final_rmse,
       max(CASE WHEN m.key = 'final_mae' THEN m.value END) AS final_mae,
       max(CASE WHEN m.key = 'final_r2' THEN m.value END) AS final_r2,
       max(CASE WHEN m.key = 'best_val_loss' THEN m.value END) AS best_val_loss,
       max(CASE WHEN m.key = 'best_model_mse' THEN m.value END) AS best_model_mse,
       max(CASE WHEN m.key = 'best_model_rmse' THEN m.value END) AS best_model_rmse,
       max(CASE WHEN m.key = 'best_model_mae' THEN m.value END) AS best_model_mae,
       max(CASE WHEN m.key = 'best_model_r2' THEN m.value END) AS best_model_r2
FROM runs r LEFT JOIN latest_metrics m USING (run_id)
GROUP BY ALL
