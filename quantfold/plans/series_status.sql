SELECT ticker, bars, feature_rows, sequences,
       CASE WHEN bars = 0 THEN 'no_data'
            WHEN feature_rows <= 60 OR floor(sequences * 0.9) = 0 THEN 'too_short'
            WHEN NOT has_run THEN 'no_run'
            WHEN NOT has_model THEN 'no_model'
            ELSE 'ready' END AS status
FROM (
  SELECT s.ticker,
         (SELECT count(*) FROM clean_bars b WHERE b.ticker = s.ticker) AS bars,
         (SELECT count(*) FROM features f WHERE f.ticker = s.ticker) AS feature_rows,
         greatest((SELECT count(*) FROM features f WHERE f.ticker = s.ticker) - 60, 0) AS sequences,
         EXISTS (SELECT 1 FROM runs r WHERE r.tags['run_type'] = 'parent' AND r.status = 'FINISHED'
                 AND r.tags['stock_ticker'] = s.ticker) AS has_run,
         EXISTS (SELECT 1 FROM best_parent p JOIN model_store m ON m.run_id = p.run_id
                 WHERE p.ticker = s.ticker) AS has_model
  FROM symbols s)
