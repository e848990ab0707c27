SELECT r.run_id, r.tags['run_type'] AS run_type, r.tags['stock_ticker'] AS ticker,
       (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS seconds,
       CASE WHEN r.tags['run_type'] = 'parent' THEN 0
            ELSE (SELECT count(DISTINCT step) FROM run_metrics m
                  WHERE m.run_id = r.run_id AND m.key = 'val_loss') END AS epochs,
       TRY_CAST(CASE WHEN r.tags['run_type'] = 'parent' THEN r.params['best_hidden_size'] ELSE r.params['hidden_size'] END AS INTEGER) AS hidden_size,
       TRY_CAST(CASE WHEN r.tags['run_type'] = 'parent' THEN r.params['best_num_layers'] ELSE r.params['num_layers'] END AS INTEGER) AS num_layers,
       TRY_CAST(CASE WHEN r.tags['run_type'] = 'parent' THEN r.params['best_batch_size'] ELSE r.params['batch_size'] END AS INTEGER) AS batch_size
FROM runs r
WHERE r.status = 'FINISHED' AND r.end_time IS NOT NULL
