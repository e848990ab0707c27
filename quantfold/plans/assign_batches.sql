-- batch_size 32, in idx order
SELECT ticker, split, idx,
       CAST(floor((row_number() OVER (PARTITION BY ticker, split ORDER BY idx) - 1) / 32) AS INTEGER) AS batch
FROM sequence_rows
