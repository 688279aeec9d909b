-- Per daily feed metric: mean before (03-31..04-06) and during (04-07..04-13) the surge, and the change.
WITH d AS (
  SELECT CAST(time AS DATE) AS day,
         CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS dau,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
         CAST(COUNT(post_id) AS DOUBLE) AS events
  FROM feed_actions GROUP BY 1
), l AS (
  SELECT 'events_per_user' AS metric, day, events / dau AS value FROM d
  UNION ALL SELECT 'views', day, views FROM d UNION ALL SELECT 'likes', day, likes FROM d
  UNION ALL SELECT 'ctr', day, likes / NULLIF(views, 0) FROM d UNION ALL SELECT 'dau', day, dau FROM d
), a AS (
  SELECT metric,
         AVG(value) FILTER (WHERE day BETWEEN DATE '2025-03-31' AND DATE '2025-04-06') AS pre_mean,
         AVG(value) FILTER (WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13') AS post_mean,
         SUM(value) FILTER (WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13') AS post_sum,
         COUNT(value) FILTER (WHERE day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13') AS post_days
  FROM l WHERE value IS NOT NULL GROUP BY 1
)
SELECT metric, pre_mean, post_mean, post_mean - pre_mean AS abs_change,
       post_sum - post_days * pre_mean AS cumulative_change,
       (post_mean - pre_mean) / NULLIF(pre_mean, 0) * 100 AS rel_change_pct
FROM a WHERE pre_mean IS NOT NULL AND post_mean IS NOT NULL
