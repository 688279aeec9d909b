-- Per arm over 2025-03-24..30: unit count and share, and the distribution of user CTR.
WITH u AS (
  SELECT exp_group, user_id,
         COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
  GROUP BY 1, 2
)
SELECT exp_group, COUNT(*) AS users, COUNT(*) / CAST((SELECT COUNT(*) FROM u) AS DOUBLE) AS share_users,
       COUNT(ctr) AS n, AVG(ctr) AS mean, STDDEV_SAMP(ctr) AS sd, MIN(ctr) AS min,
       quantile_cont(ctr, 0.25) AS q25, quantile_cont(ctr, 0.5) AS median, quantile_cont(ctr, 0.75) AS q75, MAX(ctr) AS max
FROM u GROUP BY exp_group
