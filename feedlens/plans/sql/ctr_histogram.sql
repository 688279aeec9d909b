-- 50 shared equal-width bins of user CTR for arms 1 and 2, empty bins included.
WITH u AS (
  SELECT exp_group, user_id,
         COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND exp_group IN (1, 2)
  GROUP BY 1, 2
), v AS (SELECT * FROM u WHERE ctr IS NOT NULL),
b AS (SELECT MIN(ctr) AS lo, MAX(ctr) AS hi, (MAX(ctr) - MIN(ctr)) / 50 AS w FROM v),
c AS (SELECT exp_group, CASE WHEN hi > lo THEN LEAST(CAST(floor((ctr - lo) / w) AS INTEGER), 49) ELSE 0 END AS bin, COUNT(*) AS n
      FROM v, b GROUP BY 1, 2),
grid AS (SELECT DISTINCT exp_group, CAST(unnest(range(0, 50)) AS INTEGER) AS bin FROM v)
SELECT g.exp_group, g.bin, lo + g.bin * w AS bin_lo, lo + (g.bin + 1) * w AS bin_hi, COALESCE(c.n, 0) AS users
FROM grid g CROSS JOIN b LEFT JOIN c ON c.exp_group = g.exp_group AND c.bin = g.bin
