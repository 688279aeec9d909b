-- Per cohort week and offset: users of the cohort and those who have sent a message by then.
WITH f AS (SELECT user_id, CAST(date_trunc('week', min(time)) AS DATE) AS c FROM feed_actions GROUP BY 1),
m AS (SELECT user_id, CAST(date_trunc('week', min(time)) AS DATE) AS a FROM message_actions GROUP BY 1),
u AS (SELECT f.user_id, c, a FROM f LEFT JOIN m USING (user_id)),
g AS (SELECT DISTINCT c, unnest(range(0, CAST((DATE '2025-04-28' - c) / 7 AS BIGINT) + 1)) AS o FROM f)
SELECT c AS cohort_week, CAST(o AS INT) AS week_offset, count(*) AS cohort_size,
       count(*) FILTER (WHERE a <= c + CAST(o * 7 AS INT)) AS adopters,
       count(*) FILTER (WHERE a <= c + CAST(o * 7 AS INT)) / CAST(count(*) AS DOUBLE) AS share
FROM g JOIN u USING (c) GROUP BY c, o
