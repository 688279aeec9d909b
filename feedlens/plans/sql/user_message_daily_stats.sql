-- Per user and day: messages sent and received and distinct partners; NULL receivers ignored.
WITH m AS (SELECT user_id, receiver_id, CAST(time AS DATE) AS d FROM message_actions WHERE receiver_id IS NOT NULL),
s AS (SELECT d, user_id, COUNT(*) AS ms, COUNT(DISTINCT receiver_id) AS us FROM m GROUP BY 1, 2),
r AS (SELECT d, receiver_id AS user_id, COUNT(*) AS mr, COUNT(DISTINCT user_id) AS ur FROM m GROUP BY 1, 2)
SELECT COALESCE(s.d, r.d) AS event_date, COALESCE(s.user_id, r.user_id) AS user_id,
       COALESCE(ms, 0) AS messages_sent, COALESCE(us, 0) AS users_sent,
       COALESCE(mr, 0) AS messages_received, COALESCE(ur, 0) AS users_received
FROM s FULL OUTER JOIN r ON s.d = r.d AND s.user_id = r.user_id
