-- Linked policies whose newest proposal is shared by several proposals.
WITH latest AS (
  SELECT * FROM (
    SELECT *, dense_rank() OVER (PARTITION BY policy_no ORDER BY record_created_dt DESC NULLS FIRST) AS rnk
    FROM applications WHERE policy_no IS NOT NULL
  ) WHERE rnk = 1
)
SELECT policy_no, CAST(count(*) AS BIGINT) AS tied_count,
       CAST(count(DISTINCT pos_application_no) AS BIGINT) AS distinct_numbers
FROM latest GROUP BY policy_no HAVING count(*) >= 2
