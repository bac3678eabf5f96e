-- Newest proposals per linked policy number, NULL creation time newest, ties kept.
SELECT policy_no, pos_application_rk, pos_application_no, record_created_dt FROM (
  SELECT *, dense_rank() OVER (PARTITION BY policy_no ORDER BY record_created_dt DESC NULLS FIRST) AS rnk
  FROM applications WHERE policy_no IS NOT NULL
) WHERE rnk = 1
