SELECT CAST(l_suppkey AS VARCHAR) AS ticker, CAST(l_shipdate AS DATE) AS date,
       arg_min(l_extendedprice, (l_orderkey, l_linenumber, l_extendedprice)) AS open,
       max(l_extendedprice) AS high,
       min(l_extendedprice) AS low,
       arg_max(l_extendedprice, (l_orderkey, l_linenumber, l_extendedprice)) AS close,
       CAST(trunc(sum(l_quantity)) AS BIGINT) AS volume
FROM lineitem
WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL
  AND isodow(CAST(l_shipdate AS DATE)) <= 5
GROUP BY 1, 2
