-- Per source and offset: retention pooled over cohorts first seen 2025-04-15..2025-05-04.
WITH f AS (SELECT * FROM feed_actions WHERE CAST(time AS DATE) <= DATE '2025-05-04'),
u AS (SELECT user_id, MIN(CAST(time AS DATE)) AS cd, MAX(source) AS source FROM f GROUP BY 1),
c AS (SELECT * FROM u WHERE cd >= DATE '2025-04-15'),
ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM f),
sz AS (SELECT cd, source, COUNT(*) AS n FROM c GROUP BY 1, 2),
grid AS (SELECT source, CAST(unnest(range(0, (DATE '2025-05-04' - cd) + 1)) AS INTEGER) AS day_offset, n FROM sz),
g AS (SELECT source, day_offset, COUNT(*) AS cohorts, SUM(n) AS cohort_users FROM grid GROUP BY 1, 2),
a AS (SELECT c.source, CAST(ud.d - c.cd AS INTEGER) AS day_offset, COUNT(*) AS n FROM c JOIN ud USING (user_id) GROUP BY 1, 2)
SELECT g.source, g.day_offset, g.cohorts, CAST(g.cohort_users AS BIGINT) AS cohort_users, COALESCE(a.n, 0) AS active_users,
       COALESCE(a.n, 0) / CAST(g.cohort_users AS DOUBLE) AS retention
FROM g LEFT JOIN a ON a.source IS NOT DISTINCT FROM g.source AND a.day_offset = g.day_offset
