-- Per acting user: each attribute's value on the latest row where it is set, largest on ties.
WITH r AS (
  SELECT user_id, time, gender, age, country, city, os, source, exp_group FROM feed_actions
  UNION ALL
  SELECT user_id, time, gender, age, country, city, os, source, exp_group FROM message_actions
)
SELECT user_id,
       (max({'t': time, 'v': gender}) FILTER (WHERE gender IS NOT NULL)).v AS gender,
       (max({'t': time, 'v': age}) FILTER (WHERE age IS NOT NULL)).v AS age,
       (max({'t': time, 'v': country}) FILTER (WHERE country IS NOT NULL)).v AS country,
       (max({'t': time, 'v': city}) FILTER (WHERE city IS NOT NULL)).v AS city,
       (max({'t': time, 'v': os}) FILTER (WHERE os IS NOT NULL)).v AS os,
       (max({'t': time, 'v': source}) FILTER (WHERE source IS NOT NULL)).v AS source,
       (max({'t': time, 'v': exp_group}) FILTER (WHERE exp_group IS NOT NULL)).v AS exp_group,
       max(time) AS last_seen
FROM r
GROUP BY user_id
