-- Owner's completed years of age on each policy's issue date.
WITH b AS (
  SELECT clntnum, CAST(try_strptime(cltdob, '%Y%m%d') AS DATE) AS birth FROM client_profiles
  WHERE regexp_matches(cltdob, '^[0-9]{8}$') AND cltdob NOT IN ('0', '99999999')
), i AS (
  SELECT chdrnum, CAST(try_strptime(hissdte, '%Y%m%d') AS DATE) AS issue_date FROM policy_dates
  WHERE regexp_matches(hissdte, '^[0-9]{8}$') AND hissdte NOT IN ('0', '99999999')
)
SELECT DISTINCT p.chdrnum, p.cownnum, i.issue_date,
  CAST(year(i.issue_date) - year(b.birth)
       - CASE WHEN month(i.issue_date) < month(b.birth)
                OR (month(i.issue_date) = month(b.birth) AND day(i.issue_date) < day(b.birth)) THEN 1 ELSE 0 END AS INTEGER) AS age_years
FROM policies p JOIN b ON b.clntnum = p.cownnum AND b.birth IS NOT NULL
JOIN i ON i.chdrnum = p.chdrnum AND i.issue_date IS NOT NULL
