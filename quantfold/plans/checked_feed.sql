-- Feed rows with their download's attributes and first failed validation rule.
SELECT f.*, d.fetched_at, d.status, d.auto_adjust,
       CASE
         WHEN d.download_id IS NULL THEN 'unknown_download'
         WHEN f.open IS NULL OR f.high IS NULL OR f.low IS NULL OR f.close IS NULL THEN 'missing_price'
         WHEN isnan(f.close) OR f.close <= 0 THEN 'bad_close'
         WHEN f.high < f.low THEN 'high_below_low'
         WHEN f.volume < 0 THEN 'negative_volume'
       END AS reason
FROM bar_feed f
LEFT JOIN downloads d USING (download_id)
