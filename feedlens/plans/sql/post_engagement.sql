-- Per post: views, likes, CTR, distinct viewers and likers, earliest row.
SELECT post_id,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr,
       COUNT(DISTINCT user_id) FILTER (WHERE action = 'view') AS reach,
       COUNT(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers,
       MIN(time) AS first_seen
FROM feed_actions
GROUP BY post_id
