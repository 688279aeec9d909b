-- Per user: distinct receivers and senders and messages each way; NULL receivers ignored.
WITH m AS (SELECT user_id, receiver_id FROM message_actions WHERE receiver_id IS NOT NULL),
     o AS (SELECT user_id, COUNT(DISTINCT receiver_id) AS out_degree, COUNT(*) AS messages_sent FROM m GROUP BY 1),
     i AS (SELECT receiver_id AS user_id, COUNT(DISTINCT user_id) AS in_degree, COUNT(*) AS messages_received FROM m GROUP BY 1)
SELECT COALESCE(o.user_id, i.user_id) AS user_id,
       COALESCE(out_degree, 0) AS out_degree, COALESCE(in_degree, 0) AS in_degree,
       COALESCE(messages_sent, 0) AS messages_sent, COALESCE(messages_received, 0) AS messages_received
FROM o FULL OUTER JOIN i ON o.user_id = i.user_id
