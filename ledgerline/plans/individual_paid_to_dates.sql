-- Paid-to dates of individual policies as DD/MM/YYYY.
SELECT chdrnum, tranno,
  strftime(CASE WHEN regexp_matches(ptdate, '^[0-9]{8}$') AND ptdate NOT IN ('0', '99999999')
           THEN CAST(try_strptime(ptdate, '%Y%m%d') AS DATE) END, '%d/%m/%Y') AS paid_to_dt
FROM policies WHERE substr(chdrnum, 1, 1) <> '9'
