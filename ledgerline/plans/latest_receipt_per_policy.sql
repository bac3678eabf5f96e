-- Newest receipts per policy, NULL datime newest, ties kept.
SELECT chdrnum, ttmprcno, rdocnum, datime FROM (
  SELECT *, dense_rank() OVER (PARTITION BY chdrnum ORDER BY datime DESC NULLS FIRST) AS rnk FROM receipts
) WHERE rnk = 1
