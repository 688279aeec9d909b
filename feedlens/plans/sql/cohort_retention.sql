-- Daily cohorts by first feed day and source, every offset through 2025-05-04.
WITH f AS (SELECT * FROM feed_actions WHERE CAST(time AS DATE) <= DATE '2025-05-04'),
u AS (SELECT user_id, MIN(CAST(time AS DATE)) AS cohort_day, MAX(source) AS source FROM f GROUP BY 1),
ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM f),
sz AS (SELECT cohort_day, source, COUNT(*) AS cohort_size FROM u GROUP BY 1, 2),
grid AS (SELECT cohort_day, source, cohort_size, CAST(unnest(range(0, (DATE '2025-05-04' - cohort_day) + 1)) AS INTEGER) AS day_offset FROM sz),
act AS (SELECT u.cohort_day, u.source, CAST(ud.d - u.cohort_day AS INTEGER) AS day_offset, COUNT(*) AS n FROM ud JOIN u USING (user_id) GROUP BY 1, 2, 3)
SELECT g.cohort_day, g.source, g.day_offset, g.cohort_size, COALESCE(a.n, 0) AS active_users,
       COALESCE(a.n, 0) / CAST(g.cohort_size AS DOUBLE) AS retention
FROM grid g LEFT JOIN act a
  ON a.cohort_day = g.cohort_day AND a.source IS NOT DISTINCT FROM g.source AND a.day_offset = g.day_offset
