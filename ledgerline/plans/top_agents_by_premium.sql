-- The servicing agents ranked within the top twenty by total instalment premium.
WITH i AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'issued' GROUP BY chdrnum
), t AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'proposed' GROUP BY chdrnum
), r AS (
  SELECT k.chdrnum, coalesce(i.s, t.s) AS total_sum_assured, coalesce(i.p, t.p) AS premium
  FROM (SELECT DISTINCT chdrnum FROM cover_lines) k LEFT JOIN i ON i.chdrnum = k.chdrnum LEFT JOIN t ON t.chdrnum = k.chdrnum
)
, s AS (
  SELECT a.agntnum, sum(r.premium) AS total_premium
  FROM (SELECT DISTINCT agntnum, chdrnum FROM policies WHERE agntnum IS NOT NULL) a
  LEFT JOIN r ON r.chdrnum = a.chdrnum GROUP BY a.agntnum
), ranked AS (
  SELECT agntnum, total_premium, rank() OVER (ORDER BY total_premium DESC) AS premium_rank
  FROM s WHERE total_premium IS NOT NULL
)
SELECT agntnum, CAST(total_premium AS DECIMAL(38,2)) AS total_premium, CAST(premium_rank AS INTEGER) AS premium_rank
FROM ranked WHERE premium_rank <= 20
