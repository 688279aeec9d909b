-- Per day and KPI with a value on the day and seven days earlier: both values and the percent change.
WITH fd AS (SELECT CAST(time AS DATE) AS day, COUNT(DISTINCT user_id) AS dau,
              CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
              CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
              COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
       FROM feed_actions GROUP BY 1),
md AS (SELECT CAST(time AS DATE) AS day, COUNT(DISTINCT user_id) AS dau, COUNT(*) AS n FROM message_actions GROUP BY 1),
l AS (SELECT day, 'feed_dau' AS metric, CAST(dau AS DOUBLE) AS value FROM fd
      UNION ALL SELECT day, 'views', views FROM fd UNION ALL SELECT day, 'likes', likes FROM fd
      UNION ALL SELECT day, 'ctr', ctr FROM fd
      UNION ALL SELECT day, 'messenger_dau', dau FROM md UNION ALL SELECT day, 'messages', n FROM md
      UNION ALL SELECT day, 'messages_per_user', n / CAST(dau AS DOUBLE) FROM md),
v AS (SELECT * FROM l WHERE value IS NOT NULL)
SELECT c.day, c.metric, c.value AS current, p.value AS previous,
       (c.value - p.value) / NULLIF(p.value, 0) * 100 AS change_pct
FROM v c JOIN v p ON p.metric = c.metric AND p.day = c.day - 7
