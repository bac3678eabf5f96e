-- Pairs of one employee's agent-code intervals sharing at least one day.
WITH e AS (SELECT pernr, begda, endda, usrid FROM employee_codes WHERE subty = '0050' AND endda IS NOT NULL)
SELECT a.pernr, a.begda AS begda_1, a.endda AS endda_1, a.usrid AS usrid_1,
       b.begda AS begda_2, b.endda AS endda_2, b.usrid AS usrid_2,
       CAST(least(a.endda, b.endda) - greatest(a.begda, b.begda) + 1 AS INTEGER) AS overlap_days
FROM e a JOIN e b ON a.pernr = b.pernr
WHERE greatest(a.begda, b.begda) <= least(a.endda, b.endda)
  AND (a.begda < b.begda OR (a.begda = b.begda AND (a.endda < b.endda OR (a.endda = b.endda
       AND ((a.usrid IS NULL AND b.usrid IS NOT NULL) OR a.usrid < b.usrid)))))
