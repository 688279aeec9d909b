-- The 30 days after each (country, os, metric) series' last day, anomaly 0.
WITH last AS (SELECT country, os, MAX(CAST(time AS DATE)) AS l FROM feed_actions GROUP BY 1, 2),
metrics AS (SELECT unnest(['events_per_user', 'views', 'likes', 'ctr', 'dau']) AS metric),
h AS (SELECT CAST(unnest(range(1, 31)) AS INTEGER) AS horizon)
SELECT country, os, metric, l + horizon AS day, horizon, 0 AS anomaly FROM last, metrics, h
