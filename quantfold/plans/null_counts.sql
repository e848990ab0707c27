SELECT ticker, "column", rows, missing FROM (
  SELECT upper(trim(ticker)) AS ticker, count(*) AS rows,
         count_if(open IS NULL OR isnan(open)) AS open,
         count_if(high IS NULL OR isnan(high)) AS high,
         count_if(low IS NULL OR isnan(low)) AS low,
         count_if(close IS NULL OR isnan(close)) AS close,
         count_if(adj_close IS NULL OR isnan(adj_close)) AS adj_close,
         count_if(volume IS NULL) AS volume
  FROM bar_feed GROUP BY 1)
UNPIVOT (missing FOR "column" IN (open, high, low, close, adj_close, volume))
