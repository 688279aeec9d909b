-- Per day and (country, os, source): feed and messenger KPIs, full outer join with NULL-safe keys.
WITH f AS (
  SELECT CAST(time AS DATE) AS day, country, os, source,
         COUNT(DISTINCT user_id) AS feed_dau,
         COUNT(*) FILTER (WHERE action = 'view') AS views,
         COUNT(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1, 2, 3, 4
), m AS (
  SELECT CAST(time AS DATE) AS day, country, os, source,
         COUNT(DISTINCT user_id) AS senders, COUNT(*) AS messages
  FROM message_actions GROUP BY 1, 2, 3, 4
)
SELECT COALESCE(f.day, m.day) AS day,
       CASE WHEN f.day IS NOT NULL THEN f.country ELSE m.country END AS country,
       CASE WHEN f.day IS NOT NULL THEN f.os ELSE m.os END AS os,
       CASE WHEN f.day IS NOT NULL THEN f.source ELSE m.source END AS source,
       COALESCE(f.feed_dau, 0) AS feed_dau,
       CAST(COALESCE(f.views, 0) AS BIGINT) AS views,
       CAST(COALESCE(f.likes, 0) AS BIGINT) AS likes,
       f.likes / NULLIF(CAST(f.views AS DOUBLE), 0) AS ctr,
       COALESCE(m.senders, 0) AS senders,
       COALESCE(m.messages, 0) AS messages
FROM f FULL OUTER JOIN m
  ON f.day = m.day AND f.country IS NOT DISTINCT FROM m.country
 AND f.os IS NOT DISTINCT FROM m.os AND f.source IS NOT DISTINCT FROM m.source
