-- Null, sentinel, valid and invalid counts of every packed date column.
WITH v AS (
  SELECT 'policies' AS table_name, 'ptdate' AS column_name, ptdate AS value FROM policies
  UNION ALL SELECT 'policy_dates', 'hpropdte', hpropdte FROM policy_dates
  UNION ALL SELECT 'policy_dates', 'hoissdte', hoissdte FROM policy_dates
  UNION ALL SELECT 'policy_dates', 'hissdte', hissdte FROM policy_dates
  UNION ALL SELECT 'cover_lines', 'risk_cess_date', risk_cess_date FROM cover_lines
  UNION ALL SELECT 'cover_lines', 'prem_cess_date', prem_cess_date FROM cover_lines
  UNION ALL SELECT 'client_profiles', 'cltdob', cltdob FROM client_profiles
), k AS (
  SELECT table_name, column_name,
    CASE WHEN value IS NULL THEN 'null' WHEN value IN ('0', '99999999') THEN 'sentinel'
         WHEN regexp_matches(value, '^[0-9]{8}$') AND try_strptime(value, '%Y%m%d') IS NOT NULL THEN 'valid'
         ELSE 'invalid' END AS kind
  FROM v
)
SELECT table_name, column_name,
  CAST(count(*) FILTER (WHERE kind = 'null') AS BIGINT) AS null_count,
  CAST(count(*) FILTER (WHERE kind = 'sentinel') AS BIGINT) AS sentinel_count,
  CAST(count(*) FILTER (WHERE kind = 'valid') AS BIGINT) AS valid_count,
  CAST(count(*) FILTER (WHERE kind = 'invalid') AS BIGINT) AS invalid_count
FROM k GROUP BY table_name, column_name
