-- Users and share per latest value of each profile attribute.
WITH r AS (
  SELECT user_id, time, gender, age, country, city, os, source, exp_group FROM feed_actions
  UNION ALL SELECT user_id, time, gender, age, country, city, os, source, exp_group FROM message_actions
), p AS (
  SELECT user_id,
         CAST((max({'t': time, 'v': gender}) FILTER (WHERE gender IS NOT NULL)).v AS VARCHAR) AS gender,
         CAST((max({'t': time, 'v': age}) FILTER (WHERE age IS NOT NULL)).v AS VARCHAR) AS age,
         (max({'t': time, 'v': country}) FILTER (WHERE country IS NOT NULL)).v AS country,
         (max({'t': time, 'v': city}) FILTER (WHERE city IS NOT NULL)).v AS city,
         (max({'t': time, 'v': os}) FILTER (WHERE os IS NOT NULL)).v AS os,
         (max({'t': time, 'v': source}) FILTER (WHERE source IS NOT NULL)).v AS source,
         CAST((max({'t': time, 'v': exp_group}) FILTER (WHERE exp_group IS NOT NULL)).v AS VARCHAR) AS exp_group
  FROM r GROUP BY user_id
), l AS (
  SELECT 'gender' AS dimension, gender AS value FROM p
  UNION ALL SELECT 'age', age FROM p
  UNION ALL SELECT 'country', country FROM p
  UNION ALL SELECT 'city', city FROM p
  UNION ALL SELECT 'os', os FROM p
  UNION ALL SELECT 'source', source FROM p
  UNION ALL SELECT 'exp_group', exp_group FROM p
)
SELECT dimension, value, COUNT(*) AS users, COUNT(*) / CAST((SELECT COUNT(*) FROM p) AS DOUBLE) AS share
FROM l GROUP BY 1, 2
