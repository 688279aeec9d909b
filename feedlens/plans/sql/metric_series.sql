-- The five daily feed series in long form.
WITH d AS (
  SELECT CAST(time AS DATE) AS day,
         CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         CAST(COUNT(post_id) AS DOUBLE) AS events
  FROM feed_actions GROUP BY 1
)
SELECT 'events_per_user' AS metric, day, events / dau AS value FROM d
UNION ALL SELECT 'views', day, views FROM d
UNION ALL SELECT 'likes', day, likes FROM d
UNION ALL SELECT 'ctr', day, likes / NULLIF(views, 0) FROM d
UNION ALL SELECT 'dau', day, dau FROM d
