-- Per day: distinct users with any feed row, exact-spelling views and likes, likes / views.
SELECT CAST(time AS DATE) AS day,
       COUNT(DISTINCT user_id) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
FROM feed_actions
GROUP BY 1
