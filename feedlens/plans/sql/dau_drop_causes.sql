WITH rows AS (
    SELECT DISTINCT CAST(time AS DATE) AS day, user_id, gender, age, country, city, os, source, exp_group
    FROM feed_actions
    WHERE time >= '2025-04-14' AND time < '2025-04-22'
), daily AS (
    SELECT day, gender, age, country, city, os, source, exp_group,
        grouping(gender, age, country, city, os, source, exp_group) AS free,
        count(DISTINCT user_id) AS users
    FROM rows
    GROUP BY day, CUBE (gender, age, country, city, os, source, exp_group)
), combined AS (
    SELECT free, gender, age, country, city, os, source, exp_group,
        coalesce(sum(users) FILTER (day = '2025-04-21'), 0) AS dau_day,
        coalesce(sum(users) FILTER (day < '2025-04-21'), 0) / 7.0 AS baseline_dau
    FROM daily
    GROUP BY ALL
), scored AS (
    SELECT c.*, baseline_dau - dau_day AS lost, (baseline_dau - dau_day) / total AS share_of_drop,
        2 * (baseline_dau - dau_day) / (baseline_dau + total) AS score
    FROM combined c, (SELECT baseline_dau - dau_day AS total FROM combined WHERE free = 127) WHERE free < 127 AND total > 0
)
SELECT
    concat_ws('+',
        CASE WHEN free & 64 = 0 THEN 'gender' END, CASE WHEN free & 32 = 0 THEN 'age' END,
        CASE WHEN free & 16 = 0 THEN 'country' END, CASE WHEN free & 8 = 0 THEN 'city' END,
        CASE WHEN free & 4 = 0 THEN 'os' END, CASE WHEN free & 2 = 0 THEN 'source' END,
        CASE WHEN free & 1 = 0 THEN 'exp_group' END) AS attributes,
    gender, age, country, city, os, source, exp_group,
    CAST(dau_day AS BIGINT) AS dau_day, baseline_dau, lost, share_of_drop, score,
    CAST(rank() OVER (ORDER BY round(score, 9) DESC, 7 - bit_count(free)) AS INTEGER) AS cause_rank
FROM scored
WHERE round(share_of_drop, 9) >= 0.1
