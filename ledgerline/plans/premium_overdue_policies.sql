-- In-force policies paid up to a date before 2026-06-30.
WITH d AS (
  SELECT chdrnum, CASE WHEN regexp_matches(ptdate, '^[0-9]{8}$') AND ptdate NOT IN ('0', '99999999')
                  THEN CAST(try_strptime(ptdate, '%Y%m%d') AS DATE) END AS paid_to_date
  FROM policies WHERE statcode = 'IF'
)
SELECT DISTINCT chdrnum, paid_to_date, CAST(DATE '2026-06-30' - paid_to_date AS INTEGER) AS days_overdue
FROM d WHERE paid_to_date < DATE '2026-06-30'
