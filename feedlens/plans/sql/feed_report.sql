-- Feed KPIs of the eight days before 2025-05-05.
WITH fd AS (SELECT CAST(time AS DATE) AS day, COUNT(DISTINCT user_id) AS dau,
              CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
              CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
              COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
       FROM feed_actions GROUP BY 1)
SELECT day, dau, views, likes, ctr FROM fd WHERE day BETWEEN DATE '2025-04-27' AND DATE '2025-05-04'
