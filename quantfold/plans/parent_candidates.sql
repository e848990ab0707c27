-- Parent runs in each catalogue ticker's experiment with their latest best_val_loss.
SELECT e.ticker, e.experiment, r.run_id, r.status, r.start_time, r.params,
       CASE WHEN isnan(m.value) THEN NULL ELSE m.value END AS best_val_loss
FROM experiments e
JOIN runs r ON r.experiment = e.experiment AND r.tags['run_type'] = 'parent'
LEFT JOIN latest_metrics m ON m.run_id = r.run_id AND m.key = 'best_val_loss'
