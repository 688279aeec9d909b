-- Per arm over 2025-03-24..30: summed likes and views and their ratio.
SELECT exp_group,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS global_ctr
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
GROUP BY 1
