-- Wilder smoothing with window 14 over the whole history, by recursion.
SELECT ticker, rn, date, greatest(d, 0.0) AS up_s, greatest(-d, 0.0) AS down_s
FROM rsi_steps WHERE rn = 1
UNION ALL
SELECT s.ticker, s.rn, s.date,
       (1 - 1 / 14.0) * r.up_s + greatest(s.d, 0.0) / 14.0,
       (1 - 1 / 14.0) * r.down_s + greatest(-s.d, 0.0) / 14.0
FROM rsi_smooth r JOIN rsi_steps s ON s.ticker = r.ticker AND s.rn = r.rn + 1
