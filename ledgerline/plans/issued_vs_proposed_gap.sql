-- Issued versus proposed sum assured for policies with both kinds of cover.
SELECT chdrnum,
  CAST(sum(sumins) FILTER (WHERE cover_state = 'issued') AS DECIMAL(28,2)) AS issued_sumins,
  CAST(sum(sumins) FILTER (WHERE cover_state = 'proposed') AS DECIMAL(28,2)) AS proposed_sumins,
  CAST(sum(sumins) FILTER (WHERE cover_state = 'issued') - sum(sumins) FILTER (WHERE cover_state = 'proposed') AS DECIMAL(29,2)) AS gap
FROM cover_lines GROUP BY chdrnum
HAVING count(*) FILTER (WHERE cover_state = 'issued') > 0 AND count(*) FILTER (WHERE cover_state = 'proposed') > 0
