WITH codes AS (
  SELECT CASE WHEN regexp_full_match(usrid, '[0-9]{1,7}') THEN lpad(usrid, 8, '0') ELSE usrid END AS agntnum, begda, endda
  FROM employee_codes WHERE subty = '0050'
), gone AS (
  SELECT agntnum, max(endda) FILTER (endda < DATE '2026-06-30') AS left_on FROM codes
  GROUP BY agntnum HAVING NOT coalesce(bool_or(DATE '2026-06-30' BETWEEN begda AND endda), false)
), premiums AS (
  SELECT chdrnum, coalesce(sum(instprem) FILTER (cover_state = 'issued'), sum(instprem) FILTER (cover_state = 'proposed')) AS premium
  FROM cover_lines GROUP BY chdrnum
)
SELECT DISTINCT p.chdrnum, p.agntnum, left_on, premium
FROM policies p JOIN gone USING (agntnum) LEFT JOIN premiums USING (chdrnum)
WHERE statcode = 'IF' AND tranno = (SELECT max(tranno) FROM policies n WHERE n.chdrnum = p.chdrnum)
