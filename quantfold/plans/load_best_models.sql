SELECT p.ticker, p.run_id, m.hidden_size, m.num_layers,
       coalesce(m.num_layers >= 1 AND m.hidden_size >= 1 AND m.input_size >= 1
         AND cardinality(m.weights) = 4 * m.num_layers + 2
         AND (SELECT bool_and(
                 list_contains(map_keys(m.weights), k.key)
                 AND len(m.weights[k.key]) = k.size
                 AND list_count(m.weights[k.key]) = len(m.weights[k.key]))
              FROM (SELECT 'l' || l || '.w_ih' AS key,
                           CASE WHEN l = 0 THEN 4 * m.hidden_size * m.input_size ELSE 4 * m.hidden_size * m.hidden_size END AS size
                    FROM range(m.num_layers) t(l)
                    UNION ALL SELECT 'l' || l || '.w_hh', 4 * m.hidden_size * m.hidden_size FROM range(m.num_layers) t(l)
                    UNION ALL SELECT 'l' || l || '.b_ih', 4 * m.hidden_size FROM range(m.num_layers) t(l)
                    UNION ALL SELECT 'l' || l || '.b_hh', 4 * m.hidden_size FROM range(m.num_layers) t(l)
                    UNION ALL SELECT 'head.w', m.hidden_size
                    UNION ALL SELECT 'head.b', 1) k), false) AS valid
FROM best_parent p JOIN model_store m ON m.run_id = p.run_id
