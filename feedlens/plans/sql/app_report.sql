-- Whole-app KPIs of 2025-05-04 with their change against 2025-04-27, and single-service users.
WITH fy AS (SELECT COUNT(DISTINCT user_id) AS dau, COUNT(*) FILTER (WHERE action = 'view') AS v, COUNT(*) FILTER (WHERE action = 'like') AS l
            FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-05-04'),
fp AS (SELECT COUNT(DISTINCT user_id) AS dau, COUNT(*) FILTER (WHERE action = 'view') AS v, COUNT(*) FILTER (WHERE action = 'like') AS l
       FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-04-27'),
my AS (SELECT COUNT(DISTINCT user_id) AS dau, COUNT(*) AS n FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-05-04'),
mp AS (SELECT COUNT(DISTINCT user_id) AS dau, COUNT(*) AS n FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-04-27'),
fu AS (SELECT DISTINCT user_id FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-05-04'),
mu AS (SELECT DISTINCT user_id FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-05-04'),
k AS (SELECT fy.dau AS fdy, fp.dau AS fdp,
             fy.l / NULLIF(CAST(fy.v AS DOUBLE), 0) AS cy, fp.l / NULLIF(CAST(fp.v AS DOUBLE), 0) AS cp,
             my.dau AS mdy, mp.dau AS mdp, my.n AS ny, mp.n AS np,
             my.n / NULLIF(CAST(my.dau AS DOUBLE), 0) AS uy, mp.n / NULLIF(CAST(mp.dau AS DOUBLE), 0) AS up
      FROM fy, fp, my, mp)
SELECT DATE '2025-05-04' AS report_date,
       (SELECT COUNT(*) FROM fu WHERE user_id NOT IN (SELECT user_id FROM mu)) AS feed_only_users,
       (SELECT COUNT(*) FROM mu WHERE user_id NOT IN (SELECT user_id FROM fu)) AS messenger_only_users,
       fdy AS feed_dau, (fdy - fdp) / NULLIF(CAST(fdp AS DOUBLE), 0) * 100 AS feed_dau_change_pct,
       cy AS ctr, (cy - cp) / NULLIF(cp, 0) * 100 AS ctr_change_pct,
       mdy AS messenger_dau, (mdy - mdp) / NULLIF(CAST(mdp AS DOUBLE), 0) * 100 AS messenger_dau_change_pct,
       ny AS messages, (ny - np) / NULLIF(CAST(np AS DOUBLE), 0) * 100 AS messages_change_pct,
       uy AS messages_per_user, (uy - up) / NULLIF(up, 0) * 100 AS messages_per_user_change_pct
FROM k
