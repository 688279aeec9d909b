-- Per day: users of both services, their activity, and their share of the day's users.
WITH f AS (SELECT user_id, CAST(time AS DATE) AS day, COUNT(*) AS n FROM feed_actions GROUP BY 1, 2),
     m AS (SELECT user_id, CAST(time AS DATE) AS day, COUNT(*) AS n FROM message_actions GROUP BY 1, 2),
     j AS (SELECT COALESCE(f.day, m.day) AS day, f.n AS fn, m.n AS mn FROM f FULL OUTER JOIN m ON f.user_id = m.user_id AND f.day = m.day)
SELECT day,
       COUNT(*) FILTER (WHERE fn > 0 AND mn > 0) AS users,
       CAST(COALESCE(SUM(fn) FILTER (WHERE fn > 0 AND mn > 0), 0) AS BIGINT) AS feed_actions,
       CAST(COALESCE(SUM(mn) FILTER (WHERE fn > 0 AND mn > 0), 0) AS BIGINT) AS messages,
       COUNT(*) AS total_users,
       COUNT(*) FILTER (WHERE fn > 0 AND mn > 0) / CAST(COUNT(*) AS DOUBLE) AS share
FROM j GROUP BY day
