-- Neighbouring clean dates, the newest download that holds both with an adjusted close, and the ratios chained from the last date back.
WITH neighbours AS (
  SELECT ticker, date, open, high, low, close, volume, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous
  FROM clean_bars),
shares AS (
  SELECT DISTINCT ticker, date, download_id, fetched_at, adj_close / close AS share
  FROM usable_rows WHERE adj_close > 0 AND NOT isnan(adj_close)),
steps AS (
  SELECT n.ticker, n.date, p.share / d.share AS step
  FROM neighbours n
  JOIN shares d ON d.ticker = n.ticker AND d.date = n.date
  JOIN shares p ON p.ticker = n.ticker AND p.date = n.previous AND p.download_id = d.download_id
  QUALIFY row_number() OVER (PARTITION BY n.ticker, n.date ORDER BY d.fetched_at DESC, d.download_id DESC) = 1),
factors AS (
  SELECT n.*, coalesce(product(coalesce(s.step, 1)) OVER (
           PARTITION BY n.ticker ORDER BY n.date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS factor
  FROM neighbours n LEFT JOIN steps s USING (ticker, date))
SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close, volume, factor
FROM factors
