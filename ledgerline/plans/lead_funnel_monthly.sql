-- Per lead creation month and status: distinct leads, and those reaching a proposal or a policy.
SELECT CAST(date_trunc('month', CAST(created AS DATE)) AS DATE) AS month_start, status_cd,
  CAST(count(DISTINCT row_id) AS BIGINT) AS lead_count,
  CAST(count(DISTINCT row_id) FILTER (WHERE offer_num IN (SELECT pos_application_no FROM applications)) AS BIGINT) AS with_proposal,
  CAST(count(DISTINCT row_id) FILTER (WHERE x_proposal_num IN (SELECT chdrnum FROM policies)) AS BIGINT) AS with_policy
FROM leads GROUP BY 1, 2
