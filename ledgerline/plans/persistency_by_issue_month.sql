-- Per issue month: issued policies, and those whose latest transaction is in force or lapsed.
WITH issued AS (
  SELECT chdrnum, min(CAST(try_strptime(hissdte, '%Y%m%d') AS DATE)) AS issue FROM policy_dates
  WHERE regexp_matches(hissdte, '^[0-9]{8}$') AND hissdte NOT IN ('0', '99999999')
  GROUP BY chdrnum HAVING min(CAST(try_strptime(hissdte, '%Y%m%d') AS DATE)) IS NOT NULL
), cur AS (
  SELECT chdrnum, max(CASE WHEN statcode = 'IF' THEN 1 ELSE 0 END) AS in_force,
         max(CASE WHEN statcode IN ('LA', 'SU') THEN 1 ELSE 0 END) AS lapsed
  FROM (SELECT *, dense_rank() OVER (PARTITION BY chdrnum ORDER BY tranno DESC NULLS LAST) AS rnk FROM policies)
  WHERE rnk = 1 GROUP BY chdrnum
)
SELECT CAST(date_trunc('month', i.issue) AS DATE) AS issue_month, CAST(count(*) AS BIGINT) AS issued,
       CAST(sum(c.in_force) AS BIGINT) AS in_force, CAST(sum(c.lapsed) AS BIGINT) AS lapsed,
       sum(c.in_force) / CAST(count(*) AS DOUBLE) AS persistency_rate
FROM issued i JOIN cur c ON c.chdrnum = i.chdrnum GROUP BY 1
