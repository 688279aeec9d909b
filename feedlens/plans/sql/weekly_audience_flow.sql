-- Per Monday week: retained, new and (negative) gone users, as_of 2025-05-04.
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week FROM feed_actions),
st AS (
  SELECT a.week, CASE WHEN p.user_id IS NOT NULL THEN 'retained' ELSE 'new' END AS status, a.user_id
  FROM uw a LEFT JOIN uw p ON p.user_id = a.user_id AND p.week = a.week - 7
  UNION ALL
  SELECT a.week + 7, 'gone', a.user_id
  FROM uw a LEFT JOIN uw n ON n.user_id = a.user_id AND n.week = a.week + 7
  WHERE n.user_id IS NULL AND a.week + 7 <= CAST(date_trunc('week', DATE '2025-05-04') AS DATE)
)
SELECT week, week - 7 AS previous_week, status,
       CASE WHEN status = 'gone' THEN -COUNT(DISTINCT user_id) ELSE COUNT(DISTINCT user_id) END AS num_users
FROM st GROUP BY week, status
