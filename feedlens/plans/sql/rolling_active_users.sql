-- Per day with feed rows: DAU, trailing 7- and 30-day active users, DAU / MAU.
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
days AS (SELECT DISTINCT d FROM ud)
SELECT days.d AS day,
       COUNT(DISTINCT ud.user_id) FILTER (WHERE ud.d = days.d) AS dau,
       COUNT(DISTINCT ud.user_id) FILTER (WHERE ud.d > days.d - 7) AS wau,
       COUNT(DISTINCT ud.user_id) AS mau,
       COUNT(DISTINCT ud.user_id) FILTER (WHERE ud.d = days.d) / CAST(COUNT(DISTINCT ud.user_id) AS DOUBLE) AS stickiness
FROM days JOIN ud ON ud.d BETWEEN days.d - 29 AND days.d
GROUP BY days.d
