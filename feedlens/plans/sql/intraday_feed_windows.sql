-- Per 15-minute window aligned to midnight: DAU, views, likes, CTR.
SELECT w AS window_start, w + INTERVAL 15 MINUTE AS window_end,
       COUNT(DISTINCT user_id) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
FROM (SELECT *, date_trunc('hour', time) + to_minutes(CAST(floor(minute(time) / 15) * 15 AS BIGINT)) AS w FROM feed_actions)
GROUP BY w
