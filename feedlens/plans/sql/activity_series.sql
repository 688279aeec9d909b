-- Per day with feed rows: DAU, feed rows, messages with a receiver, and their total.
WITH f AS (SELECT CAST(time AS DATE) AS day, COUNT(DISTINCT user_id) AS dau, COUNT(*) AS activity FROM feed_actions
           WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-05-04' GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS day, COUNT(*) AS n FROM message_actions
      WHERE receiver_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-05-04' GROUP BY 1)
SELECT f.day, dau, activity, COALESCE(n, 0) AS actions_mes, activity + COALESCE(n, 0) AS total_activity
FROM f LEFT JOIN m USING (day)
