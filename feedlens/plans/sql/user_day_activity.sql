-- Per user, day and stored attributes: feed rows and messages sent.
WITH r AS (
  SELECT user_id, CAST(time AS DATE) AS day, gender, age, country, city, os, source, exp_group, 1 AS f FROM feed_actions
  UNION ALL
  SELECT user_id, CAST(time AS DATE), gender, age, country, city, os, source, exp_group, 0 FROM message_actions
)
SELECT user_id, day, gender, age, country, city, os, source, exp_group,
       COUNT(*) FILTER (WHERE f = 1) AS feed_actions,
       COUNT(*) FILTER (WHERE f = 0) AS messages
FROM r
GROUP BY ALL
