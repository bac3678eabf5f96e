-- Distinct policies and rows per product and status.
SELECT cnttype, statcode, CAST(count(DISTINCT chdrnum) AS BIGINT) AS policy_count, CAST(count(*) AS BIGINT) AS row_count
FROM policies GROUP BY cnttype, statcode
