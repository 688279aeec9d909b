-- Feed KPIs of 2025-04-27..05-04 ('current') and 2025-04-20..04-27 ('previous') by day offset.
WITH fd AS (SELECT CAST(time AS DATE) AS day, COUNT(DISTINCT user_id) AS dau,
              CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
              CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
              COUNT(*) FILTER (WHERE action = 'like') / NULLIF(CAST(COUNT(*) FILTER (WHERE action = 'view') AS DOUBLE), 0) AS ctr
       FROM feed_actions GROUP BY 1),
per AS (SELECT 'current' AS period, DATE '2025-04-27' AS s, DATE '2025-05-04' AS e
        UNION ALL SELECT 'previous', DATE '2025-04-20', DATE '2025-04-27')
SELECT period, CAST(day - s AS INTEGER) AS day_offset, day, dau, views, likes, ctr FROM fd JOIN per ON day BETWEEN s AND e
