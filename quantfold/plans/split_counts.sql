SELECT ticker, count(*) AS total, count_if(split = 'train') AS train,
       count_if(split = 'validation') AS validation
FROM sequence_rows GROUP BY ticker
