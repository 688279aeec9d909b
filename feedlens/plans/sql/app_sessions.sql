-- Per user: runs of feed actions and sent messages without a pause over 30 minutes.
WITH acts AS (
  SELECT user_id, time, 1 AS f, 0 AS m FROM feed_actions
  UNION ALL SELECT user_id, time, 0, 1 FROM message_actions
), marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS s FROM acts WINDOW w AS (PARTITION BY user_id ORDER BY time, f)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY time, f ROWS UNBOUNDED PRECEDING) AS k FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       CAST(sum(f) AS BIGINT) AS feed_actions, CAST(sum(m) AS BIGINT) AS messages
FROM numbered GROUP BY user_id, k
