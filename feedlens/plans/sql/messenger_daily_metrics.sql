-- Per day: distinct senders, message rows, messages per sender.
SELECT CAST(time AS DATE) AS day,
       COUNT(DISTINCT user_id) AS dau,
       COUNT(*) AS messages_sent,
       COUNT(*) / CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS messages_per_user
FROM message_actions
GROUP BY 1
