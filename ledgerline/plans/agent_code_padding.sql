-- Agent-code records with short all-digit codes zero-padded to eight characters.
SELECT pernr, begda, endda, usrid,
       CASE WHEN regexp_matches(usrid, '^[0-9]{1,7}$') THEN lpad(usrid, 8, '0') ELSE usrid END AS agntnum
FROM employee_codes WHERE subty = '0050'
