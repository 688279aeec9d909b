-- Per run length and metric per user: moments and the smallest lift found with 80% power.
WITH acts AS (
  SELECT user_id, CAST(time AS DATE) AS day, CAST(COALESCE(action = 'view', false) AS INT) AS v, CAST(COALESCE(action = 'like', false) AS INT) AS l, 0 AS m FROM feed_actions
  UNION ALL
  SELECT user_id, CAST(time AS DATE), 0, 0, 1 FROM message_actions
), units AS (
  SELECT k.days, user_id, SUM(v) AS views, SUM(l) AS likes, SUM(m) AS messages
  FROM acts JOIN (SELECT CAST(range AS INT) AS days FROM range(1, 15)) k ON day >= DATE '2025-03-10' AND day < DATE '2025-03-10' + k.days
  GROUP BY ALL
), vals AS (
  SELECT days, 'views' AS metric, CAST(views AS DOUBLE) AS x FROM units
  UNION ALL SELECT days, 'likes', likes FROM units
  UNION ALL SELECT days, 'messages', messages FROM units
  UNION ALL SELECT days, 'ctr', likes / views FROM units WHERE views > 0
), moments AS (
  SELECT days, metric, COUNT(*) AS units, AVG(x) AS mean, VAR_SAMP(x) AS variance FROM vals GROUP BY ALL
)
SELECT *, (1.959964 + 0.841621) * SQRT(2 * variance / (units / 4)) AS min_lift,
       CASE WHEN mean <> 0 THEN (1.959964 + 0.841621) * SQRT(2 * variance / (units / 4)) / mean * 100 END AS min_lift_pct
FROM moments
