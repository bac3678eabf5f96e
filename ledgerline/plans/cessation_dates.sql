-- Base-cover cessation dates of individual policies, proposed cover first, decoded after choosing.
WITH chosen AS (
  SELECT p.chdrnum, coalesce(ct.prem_cess_date, co.prem_cess_date) AS pc, coalesce(ct.risk_cess_date, co.risk_cess_date) AS rc
  FROM policies p
  LEFT JOIN (SELECT * FROM cover_lines WHERE rider = '00' AND cover_state = 'proposed') ct ON ct.chdrnum = p.chdrnum
  LEFT JOIN (SELECT * FROM cover_lines WHERE rider = '00' AND cover_state = 'issued') co ON co.chdrnum = p.chdrnum
  WHERE substr(p.chdrnum, 1, 1) <> '9'
)
SELECT DISTINCT chdrnum,
  CASE WHEN regexp_matches(pc, '^[0-9]{8}$') AND pc NOT IN ('0', '99999999') THEN CAST(try_strptime(pc, '%Y%m%d') AS DATE) END AS prem_cess_date,
  CASE WHEN regexp_matches(rc, '^[0-9]{8}$') AND rc NOT IN ('0', '99999999') THEN CAST(try_strptime(rc, '%Y%m%d') AS DATE) END AS risk_cess_date
FROM chosen
