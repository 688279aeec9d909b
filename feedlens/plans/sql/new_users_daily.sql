-- Per day and source: active and first-day users.
WITH u AS (SELECT user_id, MIN(CAST(time AS DATE)) AS fd, MAX(source) AS src FROM feed_actions GROUP BY 1),
ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions)
SELECT d AS day, src AS source, COUNT(*) AS dau,
       COUNT(*) FILTER (WHERE d = fd) AS new_users,
       COUNT(*) FILTER (WHERE d = fd) / CAST(COUNT(*) AS DOUBLE) AS new_share
FROM ud JOIN u USING (user_id) GROUP BY 1, 2
