WITH user_weeks AS (
    SELECT user_id, CAST(date_trunc('week', "time") AS DATE) AS week,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
    FROM feed_actions
    GROUP BY ALL
), joined AS (
    SELECT user_id, min(week) AS first_week FROM user_weeks GROUP BY user_id
), cells AS (
    SELECT first_week, week, count(*) AS users, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes
    FROM user_weeks JOIN joined USING (user_id)
    GROUP BY first_week, week
), weeks AS (
    SELECT week, sum(views) AS views, sum(likes) AS likes FROM cells GROUP BY week
)
SELECT c.first_week, c.week, CAST((c.week - c.first_week) // 7 AS INTEGER) AS weeks_since, c.users, c.views, c.likes,
       c.views / nullif(w.views, 0)::DOUBLE AS share_views, c.likes / nullif(w.likes, 0)::DOUBLE AS share_likes
FROM cells c JOIN weeks w USING (week)
