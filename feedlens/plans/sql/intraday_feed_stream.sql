-- Feed 15-minute windows that close at least an hour before the latest row.
WITH w AS (
  SELECT *, date_trunc('hour', time) + to_minutes(CAST(floor(minute(time) / 15) * 15 AS BIGINT)) AS ws FROM feed_actions
)
SELECT ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end,
       COUNT(DISTINCT user_id) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
FROM w GROUP BY ws
HAVING ws + INTERVAL 15 MINUTE <= (SELECT MAX(time) FROM feed_actions) - INTERVAL 1 HOUR
