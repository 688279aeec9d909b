-- Per user and day with feed rows: exact-spelling views and likes.
SELECT CAST(time AS DATE) AS event_date, user_id,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions GROUP BY 1, 2
