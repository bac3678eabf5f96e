-- After the whole feed: per policy the newest proposal, then the largest key.
SELECT policy_no, pos_application_rk, pos_application_no, record_created_dt, application_status_rk FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_no ORDER BY record_created_dt DESC NULLS FIRST,
                                                         pos_application_rk DESC) AS rn
  FROM applications WHERE policy_no IS NOT NULL
) WHERE rn = 1
