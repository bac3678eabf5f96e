-- Cover rows whose policy number is absent from the policy table.
SELECT chdrnum, CAST(count(*) AS BIGINT) AS cover_rows,
       CAST(count(*) FILTER (WHERE cover_state = 'issued') AS BIGINT) AS issued_rows
FROM cover_lines WHERE chdrnum NOT IN (SELECT chdrnum FROM policies)
GROUP BY chdrnum
