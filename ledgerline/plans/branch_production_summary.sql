-- Per registering branch: distinct policies, in force, instalment premium and sum assured.
WITH i AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'issued' GROUP BY chdrnum
), t AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'proposed' GROUP BY chdrnum
), r AS (
  SELECT k.chdrnum, coalesce(i.s, t.s) AS total_sum_assured, coalesce(i.p, t.p) AS premium
  FROM (SELECT DISTINCT chdrnum FROM cover_lines) k LEFT JOIN i ON i.chdrnum = k.chdrnum LEFT JOIN t ON t.chdrnum = k.chdrnum
)
SELECT b.register, CAST(count(*) AS BIGINT) AS policy_count, CAST(sum(b.in_force) AS BIGINT) AS in_force_count,
       CAST(sum(r.premium) AS DECIMAL(38,2)) AS total_premium, CAST(sum(r.total_sum_assured) AS DECIMAL(38,2)) AS total_sum_assured
FROM (SELECT register, chdrnum, max(CASE WHEN statcode = 'IF' THEN 1 ELSE 0 END) AS in_force
      FROM policies GROUP BY register, chdrnum) b
LEFT JOIN r ON r.chdrnum = b.chdrnum GROUP BY b.register
