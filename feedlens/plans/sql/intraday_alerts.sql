-- Quarter-hours outside three interquartile ranges of the same quarter-hour on the seven days before.
WITH slots AS (SELECT unnest(generate_series(TIMESTAMP '2025-03-03', TIMESTAMP '2025-05-04 23:45:00', INTERVAL 15 MINUTE)) AS w),
f AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS w, count(DISTINCT user_id) AS feed_users,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes FROM feed_actions GROUP BY 1),
m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS w, count(DISTINCT user_id) AS senders, count(*) AS messages FROM message_actions GROUP BY 1),
long AS (
  SELECT w, metric, coalesce(value, 0) AS value FROM (
    SELECT w, unnest(['feed_users', 'views', 'likes', 'senders', 'messages']) AS metric,
           unnest([feed_users, views, likes, senders, messages]) AS value
    FROM slots LEFT JOIN f USING (w) LEFT JOIN m USING (w))
), b AS (
  SELECT a.w, a.metric, a.value, list_sort(list(p.value)) AS s
  FROM long a JOIN long p ON p.metric = a.metric AND p.w IN (a.w - INTERVAL 1 DAY, a.w - INTERVAL 2 DAY, a.w - INTERVAL 3 DAY,
       a.w - INTERVAL 4 DAY, a.w - INTERVAL 5 DAY, a.w - INTERVAL 6 DAY, a.w - INTERVAL 7 DAY)
  WHERE a.w >= TIMESTAMP '2025-03-10' GROUP BY ALL
), q AS (SELECT *, (s[2] + s[3]) / 2.0 AS q1, (s[5] + s[6]) / 2.0 AS q3 FROM b)
SELECT w AS window_start, metric, CAST(value AS BIGINT) AS value,
       CAST(q1 - 3 * (q3 - q1) AS DOUBLE) AS lower, CAST(q3 + 3 * (q3 - q1) AS DOUBLE) AS upper
FROM q WHERE value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
