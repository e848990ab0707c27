-- Experiment name of every catalogue ticker.
SELECT ticker,
       CASE WHEN name IS NULL OR name = '' THEN 'price_lstm/' || ticker
            ELSE 'price_lstm/' || ticker || '_' || replace(name, ' ', '_') END AS experiment
FROM symbols
