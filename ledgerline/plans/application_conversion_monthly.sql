-- Per received month: proposals, those linked to an existing policy, and the rate.
SELECT CAST(date_trunc('month', CAST(proposal_received_dt AS DATE)) AS DATE) AS month_start,
  CAST(count(*) AS BIGINT) AS applications,
  CAST(count(*) FILTER (WHERE policy_no IN (SELECT chdrnum FROM policies)) AS BIGINT) AS converted,
  CAST(count(*) FILTER (WHERE policy_no IN (SELECT chdrnum FROM policies)) AS DOUBLE) / count(*) AS conversion_rate
FROM applications GROUP BY 1
