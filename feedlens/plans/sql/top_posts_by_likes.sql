-- The 100 most liked posts, ties by post id.
WITH p AS (
  SELECT post_id,
         CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr,
         COUNT(DISTINCT user_id) FILTER (WHERE action = 'view') AS reach
  FROM feed_actions GROUP BY post_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY likes DESC, post_id ASC) AS INTEGER) AS rank, post_id, likes, views, ctr, reach
FROM p
QUALIFY rank <= 100
