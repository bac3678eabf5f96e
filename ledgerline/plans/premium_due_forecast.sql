WITH newest AS (
  SELECT *, max(tranno) OVER (PARTITION BY chdrnum) AS last FROM policies
), paid AS (
  SELECT DISTINCT chdrnum, try_strptime(ptdate, '%Y%m%d')::DATE AS paid_to, 12 // billfreq::INT AS step
  FROM newest WHERE tranno = last AND statcode = 'IF' AND billfreq IN ('01', '02', '04', '12')
    AND regexp_full_match(ptdate, '[0-9]{8}') AND ptdate <> '99999999'
), covers AS (
  SELECT chdrnum, coalesce(sum(instprem) FILTER (cover_state = 'issued'), sum(instprem) FILTER (cover_state = 'proposed')) AS premium,
    max(try_strptime(CASE WHEN regexp_full_match(prem_cess_date, '[0-9]{8}') AND prem_cess_date <> '99999999' THEN prem_cess_date END, '%Y%m%d')::DATE)
      FILTER (rider = '00') AS ends
  FROM cover_lines GROUP BY chdrnum
), dues AS (
  SELECT chdrnum, (paid_to + to_months((n * step)::INT))::DATE AS due, premium, ends
  FROM paid LEFT JOIN covers USING (chdrnum), range(0, 600) r(n) WHERE paid_to IS NOT NULL
), months AS (
  SELECT (DATE '2026-07-01' + to_months(m::INT))::DATE AS month_start FROM range(0, 12) r(m)
)
SELECT month_start, count(DISTINCT chdrnum), count(chdrnum), coalesce(sum(premium), 0)::DECIMAL(38, 2)
FROM months LEFT JOIN dues ON date_trunc('month', due) = month_start AND (ends IS NULL OR due < ends)
GROUP BY month_start
