-- Daily, weekly (Monday) and monthly users of the feed, senders, and either.
WITH r AS (
  SELECT user_id, CAST(time AS DATE) AS d, true AS f FROM feed_actions
  UNION ALL SELECT user_id, CAST(time AS DATE), false FROM message_actions
), g AS (
  SELECT 'day' AS grain, d AS p, user_id, f FROM r
  UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), user_id, f FROM r
  UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), user_id, f FROM r
)
SELECT grain, p AS period_start,
       COUNT(DISTINCT user_id) FILTER (WHERE f) AS feed_users,
       COUNT(DISTINCT user_id) FILTER (WHERE NOT f) AS messenger_users,
       COUNT(DISTINCT user_id) AS any_users
FROM g GROUP BY 1, 2
