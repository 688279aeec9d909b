WITH per_user AS (
    SELECT CAST(time AS DATE) AS day, user_id, count(*) AS events,
        count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM feed_actions
    GROUP BY ALL
), daily AS (
    SELECT day, count(*)::DOUBLE AS dau, sum(events) / count(*) AS events_per_user, sum(views)::DOUBLE AS views,
        sum(likes)::DOUBLE AS likes, sum(likes) / nullif(sum(views), 0) AS ctr
    FROM per_user
    GROUP BY day
), series AS (
    UNPIVOT daily ON events_per_user, views, likes, ctr, dau INTO NAME metric VALUE value
), starts AS (
    SELECT DATE '2025-04-07' AS start UNION ALL
    SELECT CAST(unnest(generate_series(DATE '2025-03-10', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE)
), effects AS (
    SELECT metric, start,
        avg(value) FILTER (day >= start) - avg(value) FILTER (day < start) AS effect
    FROM series, starts
    WHERE day BETWEEN start - 7 AND start + 6
    GROUP BY metric, start
)
SELECT s.metric, s.effect,
    CAST(count(p.effect) AS INTEGER) AS placebos,
    CAST(count(*) FILTER (round(abs(p.effect), 9) >= round(abs(s.effect), 9)) AS INTEGER) AS as_large,
    (count(*) FILTER (round(abs(p.effect), 9) >= round(abs(s.effect), 9)) + 1) / (count(p.effect) + 1) AS p_value
FROM effects s LEFT JOIN effects p ON p.metric = s.metric AND p.start < '2025-04-07'
WHERE s.start = '2025-04-07' AND s.effect IS NOT NULL
GROUP BY s.metric, s.effect
