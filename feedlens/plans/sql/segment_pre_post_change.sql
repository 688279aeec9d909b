-- Per (country, os, metric) series: surge-week change against the week before.
WITH d AS (
  SELECT country, os, CAST(time AS DATE) AS day,
         CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         CAST(COUNT(post_id) AS DOUBLE) AS events
  FROM feed_actions GROUP BY 1, 2, 3
), l AS (
  SELECT country, os, 'events_per_user' AS metric, day, events / dau AS value FROM d
  UNION ALL SELECT country, os, 'views', day, views FROM d UNION ALL SELECT country, os, 'likes', day, likes FROM d
  UNION ALL SELECT country, os, 'ctr', day, likes / NULLIF(views, 0) FROM d UNION ALL SELECT country, os, 'dau', day, dau FROM d
), a AS (
  SELECT country, os, metric,
         COUNT(value) FILTER (WHERE day BETWEEN DATE '2025-03-31' AND DATE '2025-04-06') AS pre_days,
         COUNT(value) FILTER (WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13') AS post_days,
         AVG(value) FILTER (WHERE day BETWEEN DATE '2025-03-31' AND DATE '2025-04-06') AS pre_mean,
         AVG(value) FILTER (WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13') AS post_mean,
         SUM(value) FILTER (WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13') AS post_sum
  FROM l WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT country, os, metric, CAST(pre_days AS INTEGER) AS pre_days, CAST(post_days AS INTEGER) AS post_days,
       pre_mean, post_mean, post_mean - pre_mean AS abs_change, post_sum - post_days * pre_mean AS cumulative_change,
       (post_mean - pre_mean) / NULLIF(pre_mean, 0) * 100 AS rel_change_pct
FROM a WHERE pre_days > 0 AND post_days > 0
