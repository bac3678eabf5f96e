-- Receipt documents loaded more than once.
SELECT rdocnum, CAST(count(*) AS BIGINT) AS copies FROM receipts GROUP BY rdocnum HAVING count(*) >= 2
