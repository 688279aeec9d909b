-- The five-line feed report of 2025-05-04.
WITH d AS (SELECT COUNT(DISTINCT user_id) AS dau,
                  COUNT(*) FILTER (WHERE action = 'view') AS v,
                  COUNT(*) FILTER (WHERE action = 'like') AS l
           FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-05-04')
SELECT DATE '2025-05-04' AS report_date,
       'Feed report for 2025-05-04' || chr(10) || 'DAU: ' || dau || chr(10) || 'Views: ' || v || chr(10)
       || 'Likes: ' || l || chr(10) || 'CTR: '
       || COALESCE(printf('%.2f', round(CAST(l AS DECIMAL(38, 10)) / NULLIF(v, 0), 2)), 'n/a') AS text
FROM d
