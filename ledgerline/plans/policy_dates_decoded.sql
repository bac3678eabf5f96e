-- Packed proposal, conversion and issue dates decoded; sentinels and impossible dates NULL.
SELECT chdrnum,
  CASE WHEN regexp_matches(hpropdte, '^[0-9]{8}$') AND hpropdte NOT IN ('0', '99999999') THEN CAST(try_strptime(hpropdte, '%Y%m%d') AS DATE) END AS proposal_date,
  CASE WHEN regexp_matches(hoissdte, '^[0-9]{8}$') AND hoissdte NOT IN ('0', '99999999') THEN CAST(try_strptime(hoissdte, '%Y%m%d') AS DATE) END AS conversion_date,
  CASE WHEN regexp_matches(hissdte, '^[0-9]{8}$') AND hissdte NOT IN ('0', '99999999') THEN CAST(try_strptime(hissdte, '%Y%m%d') AS DATE) END AS issue_date
FROM policy_dates
