-- Per servicing agent: distinct policies, policies in force and total instalment premium.
WITH i AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'issued' GROUP BY chdrnum
), t AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'proposed' GROUP BY chdrnum
), r AS (
  SELECT k.chdrnum, coalesce(i.s, t.s) AS total_sum_assured, coalesce(i.p, t.p) AS premium
  FROM (SELECT DISTINCT chdrnum FROM cover_lines) k LEFT JOIN i ON i.chdrnum = k.chdrnum LEFT JOIN t ON t.chdrnum = k.chdrnum
)
SELECT a.agntnum, CAST(count(*) AS BIGINT) AS policy_count, CAST(sum(a.in_force) AS BIGINT) AS in_force_count,
       CAST(sum(r.premium) AS DECIMAL(38,2)) AS total_premium
FROM (SELECT agntnum, chdrnum, max(CASE WHEN statcode = 'IF' THEN 1 ELSE 0 END) AS in_force
      FROM policies WHERE agntnum IS NOT NULL GROUP BY agntnum, chdrnum) a
LEFT JOIN r ON r.chdrnum = a.chdrnum
GROUP BY a.agntnum
