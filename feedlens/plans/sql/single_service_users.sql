-- Feed-only and messenger-only users over 2025-03-03..2025-05-04 in three scopes.
WITH ud AS (
  SELECT user_id, day, bool_or(f) AS f, bool_or(NOT f) AS m FROM (
    SELECT user_id, CAST(time AS DATE) AS day, true AS f FROM feed_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-05-04'
    UNION ALL
    SELECT user_id, CAST(time AS DATE), false FROM message_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-05-04'
  ) GROUP BY 1, 2
), u AS (
  SELECT user_id,
         bool_or(f AND NOT m) AS any_f, bool_or(m AND NOT f) AS any_m,
         bool_or(f) AS life_f, bool_or(m) AS life_m,
         bool_or(day = DATE '2025-05-04' AND f AND NOT m) AS day_f,
         bool_or(day = DATE '2025-05-04' AND m AND NOT f) AS day_m
  FROM ud GROUP BY 1
)
SELECT 'any_day' AS scope, COUNT(*) FILTER (WHERE any_f) AS feed_only, COUNT(*) FILTER (WHERE any_m) AS messenger_only FROM u
UNION ALL
SELECT 'lifetime', COUNT(*) FILTER (WHERE life_f AND NOT life_m), COUNT(*) FILTER (WHERE life_m AND NOT life_f) FROM u
UNION ALL
SELECT 'day', COUNT(*) FILTER (WHERE day_f), COUNT(*) FILTER (WHERE day_m) FROM u
