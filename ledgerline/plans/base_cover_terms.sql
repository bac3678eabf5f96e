-- Base-cover terms of individual policies, proposed cover first.
SELECT DISTINCT p.chdrnum, coalesce(ct.prem_cess_term, co.prem_cess_term) AS premium_paying_term,
       coalesce(ct.risk_cess_term, co.risk_cess_term) AS policy_term
FROM policies p
LEFT JOIN (SELECT * FROM cover_lines WHERE rider = '00' AND cover_state = 'proposed') ct ON ct.chdrnum = p.chdrnum
LEFT JOIN (SELECT * FROM cover_lines WHERE rider = '00' AND cover_state = 'issued') co ON co.chdrnum = p.chdrnum
WHERE substr(p.chdrnum, 1, 1) <> '9'
