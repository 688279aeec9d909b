-- Messenger 15-minute windows that close at least an hour before the latest row.
WITH w AS (
  SELECT *, date_trunc('hour', time) + to_minutes(CAST(floor(minute(time) / 15) * 15 AS BIGINT)) AS ws FROM message_actions
)
SELECT ws AS window_start, ws + INTERVAL 15 MINUTE AS window_end,
       COUNT(DISTINCT user_id) AS senders, COUNT(*) AS messages,
       COUNT(*) / CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS messages_per_sender
FROM w GROUP BY ws
HAVING ws + INTERVAL 15 MINUTE <= (SELECT MAX(time) FROM message_actions) - INTERVAL 1 HOUR
