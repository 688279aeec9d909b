-- Per day: active users, rows with a post, and their mean per active user.
SELECT CAST(time AS DATE) AS day,
       COUNT(DISTINCT user_id) AS active_users,
       COUNT(post_id) AS events,
       COUNT(post_id) / CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS events_per_user
FROM feed_actions
GROUP BY 1
