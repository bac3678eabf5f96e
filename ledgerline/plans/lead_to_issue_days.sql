-- Days from a policy's first lead to its issue date.
WITH l AS (
  SELECT x_proposal_num AS chdrnum, min(created) AS first_lead_created FROM leads
  WHERE x_proposal_num IS NOT NULL AND created IS NOT NULL GROUP BY x_proposal_num
), i AS (
  SELECT chdrnum, min(CAST(try_strptime(hissdte, '%Y%m%d') AS DATE)) AS issue_date FROM policy_dates
  WHERE regexp_matches(hissdte, '^[0-9]{8}$') AND hissdte NOT IN ('0', '99999999') GROUP BY chdrnum
)
SELECT l.chdrnum, l.first_lead_created, i.issue_date,
       CAST(i.issue_date - CAST(l.first_lead_created AS DATE) AS INTEGER) AS lead_to_issue_days
FROM l JOIN i ON i.chdrnum = l.chdrnum WHERE i.issue_date IS NOT NULL
