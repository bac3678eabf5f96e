-- Per receipt month: distinct documents, amount over distinct documents, paying policies.
WITH docs AS (SELECT DISTINCT ON (rdocnum) * FROM receipts)
SELECT CAST(date_trunc('month', CAST(datime AS DATE)) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS receipts,
       CAST(sum(origamt) AS DECIMAL(38,2)) AS amount, CAST(count(DISTINCT chdrnum) AS BIGINT) AS paying_policies
FROM docs GROUP BY 1
