-- Per agent channel and sub-channel: policies at their latest transaction and the lapsed share.
WITH cur AS (
  SELECT chdrnum, agntnum, max(CASE WHEN statcode IN ('LA', 'SU') THEN 1 ELSE 0 END) AS lapsed
  FROM (SELECT *, dense_rank() OVER (PARTITION BY chdrnum ORDER BY tranno DESC NULLS LAST) AS rnk FROM policies)
  WHERE rnk = 1 GROUP BY chdrnum, agntnum
), g AS (
  SELECT c.channel, c.sub_channel, p.chdrnum, max(p.lapsed) AS lapsed
  FROM cur p LEFT JOIN agent_channels c ON c.agntnum = p.agntnum
  GROUP BY c.channel, c.sub_channel, p.chdrnum
)
SELECT channel, sub_channel, CAST(count(*) AS BIGINT) AS policy_count, CAST(sum(lapsed) AS BIGINT) AS lapsed_count,
       sum(lapsed) / CAST(count(*) AS DOUBLE) AS lapse_rate
FROM g GROUP BY channel, sub_channel
