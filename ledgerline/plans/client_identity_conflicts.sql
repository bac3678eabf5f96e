-- Cleaned tax identity numbers shared by two or more clients.
WITH c AS (SELECT clntnum, nullif(upper(regexp_replace(zpanno, '[^0-9A-Za-z]', '', 'g')), '') AS z FROM client_profiles)
SELECT z AS zpanno_clean, CAST(count(DISTINCT clntnum) AS BIGINT) AS client_count, min(clntnum) AS first_clntnum
FROM c WHERE z IS NOT NULL GROUP BY z HAVING count(DISTINCT clntnum) >= 2
