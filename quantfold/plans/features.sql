-- Feature rows: indicator rows without any NULL feature.
SELECT * FROM indicators
WHERE close IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL
  AND volume IS NOT NULL AND ret IS NOT NULL AND ma20 IS NOT NULL AND ma50 IS NOT NULL
  AND volatility IS NOT NULL AND rsi IS NOT NULL
