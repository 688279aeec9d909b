-- The activity series with the surge flag and whole-series z-scores of DAU and total activity.
WITH f AS (SELECT CAST(time AS DATE) AS day, COUNT(DISTINCT user_id) AS dau, COUNT(*) AS activity FROM feed_actions
           WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-05-04' GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS day, COUNT(*) AS n FROM message_actions
      WHERE receiver_id IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-05-04' GROUP BY 1),
s AS (SELECT f.day, dau, activity, COALESCE(n, 0) AS actions_mes, activity + COALESCE(n, 0) AS total_activity FROM f LEFT JOIN m USING (day)),
st AS (SELECT AVG(dau) AS dm, STDDEV_SAMP(dau) AS ds, AVG(total_activity) AS am, STDDEV_SAMP(total_activity) AS asd FROM s)
SELECT day, dau, activity, actions_mes, total_activity,
       CAST(day BETWEEN DATE '2025-04-07' AND DATE '2025-04-13' AS INTEGER) AS anomaly,
       dm AS dau_mean, ds AS dau_sd, am AS act_mean, asd AS act_sd,
       (dau - dm) / NULLIF(ds, 0) AS dau_stand, (total_activity - am) / NULLIF(asd, 0) AS act_stand
FROM s, st
