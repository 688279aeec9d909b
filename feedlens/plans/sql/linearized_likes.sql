-- Units of arms 1 and 2: likes linearized by arm 1's global CTR.
WITH u AS (
  SELECT exp_group, user_id,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND exp_group IN (1, 2)
  GROUP BY 1, 2
), g AS (SELECT SUM(likes) / CAST(SUM(views) AS DOUBLE) AS g FROM u WHERE exp_group = 1)
SELECT exp_group, user_id, likes, views, likes - g * views AS linearized FROM u, g
