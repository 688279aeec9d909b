-- The five daily feed series per (country, os) as stored, NULL a segment of its own.
WITH d AS (
  SELECT country, os, CAST(time AS DATE) AS day,
         CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         CAST(COUNT(post_id) AS DOUBLE) AS events
  FROM feed_actions GROUP BY 1, 2, 3
)
SELECT country, os, 'events_per_user' AS metric, day, events / dau AS value FROM d
UNION ALL SELECT country, os, 'views', day, views FROM d
UNION ALL SELECT country, os, 'likes', day, likes FROM d
UNION ALL SELECT country, os, 'ctr', day, likes / NULLIF(views, 0) FROM d
UNION ALL SELECT country, os, 'dau', day, dau FROM d
