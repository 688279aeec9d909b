-- Each day's CTR change against a week earlier, split by segment into mix and rate effects.
WITH c AS (
  SELECT CAST(time AS DATE) AS day, country, os, source,
         COUNT(*) FILTER (WHERE action = 'view') AS v, COUNT(*) FILTER (WHERE action = 'like') AS l
  FROM feed_actions GROUP BY ALL
), t AS (
  SELECT day, SUM(v) AS v, SUM(l) AS l FROM c GROUP BY day HAVING SUM(v) > 0
), days AS (
  SELECT n.day, n.v, n.l, p.v AS pv, p.l AS pl FROM t n JOIN t p ON p.day = n.day - 7
), s AS (
  SELECT d.*, k.country, k.os, k.source,
         COALESCE(n.v, 0) AS sv, COALESCE(n.l, 0) AS sl, COALESCE(p.v, 0) AS spv, COALESCE(p.l, 0) AS spl
  FROM days d
  CROSS JOIN (SELECT DISTINCT country, os, source FROM c) k
  LEFT JOIN c n ON n.day = d.day AND (n.country, n.os, n.source) IS NOT DISTINCT FROM (k.country, k.os, k.source)
  LEFT JOIN c p ON p.day = d.day - 7 AND (p.country, p.os, p.source) IS NOT DISTINCT FROM (k.country, k.os, k.source)
), r AS (
  SELECT *, sl / NULLIF(sv, 0) AS ctr, spl / NULLIF(spv, 0) AS pctr, (l / v + pl / pv) / 2 AS overall
  FROM s WHERE sv + sl + spv + spl > 0
)
SELECT CAST(day AS DATE) AS day, country, os, source, sv / v AS view_share, spv / pv AS previous_view_share,
       (sv / v - spv / pv) * (COALESCE((ctr + pctr) / 2, ctr, pctr, 0) - overall) AS mix_effect,
       CASE WHEN sv > 0 AND spv > 0 THEN (sv / v + spv / pv) / 2 * (ctr - pctr)
            ELSE CASE WHEN sv = 0 THEN sl / v ELSE 0 END - CASE WHEN spv = 0 THEN spl / pv ELSE 0 END END AS rate_effect
FROM r
