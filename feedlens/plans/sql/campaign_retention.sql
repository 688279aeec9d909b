-- The 2025-03-17 ads cohort beside the pooled other cohorts, offsets 0 to 48.
WITH f AS (SELECT * FROM feed_actions WHERE CAST(time AS DATE) <= DATE '2025-05-04'),
u AS (SELECT user_id, MIN(CAST(time AS DATE)) AS cd, MAX(source) AS src FROM f GROUP BY 1),
ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM f),
offs AS (SELECT CAST(o AS INTEGER) AS k FROM range(0, 49) t(o)),
camp AS (SELECT user_id FROM u WHERE cd = DATE '2025-03-17' AND src = 'ads'),
pool AS (SELECT user_id, cd FROM u WHERE cd <> DATE '2025-03-17'),
camp_act AS (SELECT CAST(ud.d - DATE '2025-03-17' AS INTEGER) AS k, COUNT(*) AS n FROM camp JOIN ud USING (user_id) GROUP BY 1),
pool_size AS (SELECT k, COUNT(*) AS n FROM pool, offs WHERE pool.cd + k <= DATE '2025-05-04' GROUP BY k),
pool_act AS (SELECT CAST(ud.d - pool.cd AS INTEGER) AS k, COUNT(*) AS n FROM pool JOIN ud USING (user_id) GROUP BY 1)
SELECT offs.k AS day_offset,
       (SELECT COUNT(*) FROM camp) AS campaign_size,
       COALESCE(ca.n, 0) AS campaign_active,
       COALESCE(ca.n, 0) / NULLIF(CAST((SELECT COUNT(*) FROM camp) AS DOUBLE), 0) AS campaign_retention,
       COALESCE(ps.n, 0) AS pooled_size,
       COALESCE(pa.n, 0) AS pooled_active,
       COALESCE(pa.n, 0) / NULLIF(CAST(COALESCE(ps.n, 0) AS DOUBLE), 0) AS pooled_retention
FROM offs LEFT JOIN camp_act ca ON ca.k = offs.k LEFT JOIN pool_size ps ON ps.k = offs.k LEFT JOIN pool_act pa ON pa.k = offs.k
