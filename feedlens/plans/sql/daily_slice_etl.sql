-- The slice rows the daily load writes for as_of 2025-04-14, that is for 2025-04-13.
WITH m AS (SELECT * FROM message_actions WHERE receiver_id IS NOT NULL),
acts AS (SELECT user_id, time, os, gender, age FROM feed_actions UNION ALL SELECT user_id, time, os, gender, age FROM m),
f AS (SELECT CAST(time AS DATE) AS d, user_id, COUNT(*) AS fr,
             COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
      FROM feed_actions GROUP BY 1, 2),
s AS (SELECT CAST(time AS DATE) AS d, user_id, COUNT(*) AS ms, COUNT(DISTINCT receiver_id) AS us FROM m GROUP BY 1, 2),
r AS (SELECT CAST(time AS DATE) AS d, receiver_id AS user_id, COUNT(*) AS mr, COUNT(DISTINCT user_id) AS ur FROM m GROUP BY 1, 2),
keys AS (SELECT d, user_id FROM f UNION SELECT d, user_id FROM s UNION SELECT d, user_id FROM r),
pd AS (SELECT user_id, CAST(time AS DATE) AS d,
              max({'t': time, 'v': os}) FILTER (WHERE os IS NOT NULL) AS os_s,
              max({'t': time, 'v': gender}) FILTER (WHERE gender IS NOT NULL) AS g_s,
              max({'t': time, 'v': age}) FILTER (WHERE age IS NOT NULL) AS a_s
       FROM acts GROUP BY 1, 2),
run AS (SELECT k.d, k.user_id,
               max(pd.os_s) OVER w AS os_s, max(pd.g_s) OVER w AS g_s, max(pd.a_s) OVER w AS a_s
        FROM keys k LEFT JOIN pd USING (d, user_id)
        WINDOW w AS (PARTITION BY k.user_id ORDER BY k.d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
udm AS (SELECT run.d AS event_date, run.user_id,
               COALESCE(run.os_s.v, 'unknown') AS os,
               COALESCE(CAST(run.g_s.v AS VARCHAR), 'unknown') AS gender,
               COALESCE(CAST(run.a_s.v AS VARCHAR), 'unknown') AS age,
               COALESCE(f.fr, 0) AS feed_rows,
               COALESCE(f.views, 0) AS views, COALESCE(f.likes, 0) AS likes,
               COALESCE(r.mr, 0) AS messages_received, COALESCE(s.ms, 0) AS messages_sent,
               COALESCE(r.ur, 0) AS users_received, COALESCE(s.us, 0) AS users_sent
        FROM run LEFT JOIN f USING (d, user_id) LEFT JOIN s USING (d, user_id) LEFT JOIN r USING (d, user_id)),
kept AS (SELECT * FROM udm WHERE feed_rows > 0 AND messages_sent + messages_received > 0),
sl AS (
  SELECT event_date, dimension, dimension_value,
         CAST(SUM(views) AS BIGINT) AS views, CAST(SUM(likes) AS BIGINT) AS likes,
         CAST(SUM(messages_received) AS BIGINT) AS messages_received, CAST(SUM(messages_sent) AS BIGINT) AS messages_sent,
         CAST(SUM(users_received) AS BIGINT) AS users_received, CAST(SUM(users_sent) AS BIGINT) AS users_sent
  FROM (
    SELECT event_date, 'os' AS dimension, os AS dimension_value, * EXCLUDE (event_date) FROM kept
    UNION ALL SELECT event_date, 'gender', gender, * EXCLUDE (event_date) FROM kept
    UNION ALL SELECT event_date, 'age', age, * EXCLUDE (event_date) FROM kept
  ) GROUP BY 1, 2, 3
)
SELECT * FROM sl WHERE event_date = DATE '2025-04-13'
