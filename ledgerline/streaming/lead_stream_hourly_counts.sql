-- After the whole feed: distinct leads per creation hour.
SELECT CAST(date_trunc('hour', created) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', created) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       CAST(count(DISTINCT row_id) AS BIGINT) AS lead_count
FROM leads WHERE created IS NOT NULL GROUP BY 1, 2
