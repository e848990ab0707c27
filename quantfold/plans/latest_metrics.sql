-- Latest value per run and metric key: greatest (step, ts), then value (NaN highest).
SELECT run_id, key, value
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, key
                               ORDER BY step DESC, ts DESC, value DESC) AS rn
  FROM run_metrics)
WHERE rn = 1
