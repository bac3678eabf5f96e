-- Per agent channel and sub-channel: distinct policies and their total sum assured.
WITH i AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'issued' GROUP BY chdrnum
), t AS (
  SELECT chdrnum, sum(sumins) AS s, sum(instprem) AS p FROM cover_lines WHERE cover_state = 'proposed' GROUP BY chdrnum
), r AS (
  SELECT k.chdrnum, coalesce(i.s, t.s) AS total_sum_assured, coalesce(i.p, t.p) AS premium
  FROM (SELECT DISTINCT chdrnum FROM cover_lines) k LEFT JOIN i ON i.chdrnum = k.chdrnum LEFT JOIN t ON t.chdrnum = k.chdrnum
)
, g AS (
  SELECT DISTINCT c.channel, c.sub_channel, p.chdrnum
  FROM (SELECT DISTINCT chdrnum, agntnum FROM policies) p LEFT JOIN agent_channels c ON c.agntnum = p.agntnum
)
SELECT g.channel, g.sub_channel, CAST(count(*) AS BIGINT) AS policy_count,
       CAST(sum(r.total_sum_assured) AS DECIMAL(38,2)) AS total_sum_assured
FROM g LEFT JOIN r ON r.chdrnum = g.chdrnum GROUP BY g.channel, g.sub_channel
