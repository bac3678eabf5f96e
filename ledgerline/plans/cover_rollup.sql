-- Per-policy cover totals, issued total else proposed total, per measure.
WITH i AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p, sum(singp) AS g FROM cover_lines
  WHERE cover_state = 'issued' GROUP BY chdrnum
), t AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p, sum(singp) AS g FROM cover_lines
  WHERE cover_state = 'proposed' GROUP BY chdrnum
), k AS (SELECT DISTINCT chdrnum FROM cover_lines)
SELECT k.chdrnum, CAST(coalesce(i.s, t.s) AS DECIMAL(28,2)) AS total_sum_assured,
       CAST(coalesce(i.p, t.p) AS DECIMAL(28,2)) AS premium, CAST(coalesce(i.g, t.g) AS DECIMAL(28,2)) AS singprem
FROM k LEFT JOIN i ON i.chdrnum = k.chdrnum LEFT JOIN t ON t.chdrnum = k.chdrnum
