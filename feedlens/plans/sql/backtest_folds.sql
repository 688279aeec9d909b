-- Rolling and expanding train/test days of each fold (min_train 7, step 7, horizon 7).
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS day FROM feed_actions
           WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-05-04'),
n AS (SELECT day, ROW_NUMBER() OVER (ORDER BY day) - 1 AS i, COUNT(*) OVER () AS n FROM f),
k AS (SELECT CAST(unnest(range(0, CAST(floor(((SELECT MAX(n) FROM n) - 14) / 7) + 1 AS BIGINT))) AS INTEGER) AS fold),
w AS (SELECT unnest(['rolling', 'expanding']) AS wname)
SELECT wname AS "window", fold, day,
       CASE WHEN i BETWEEN 7 + 7 * fold AND 13 + 7 * fold THEN 'test' ELSE 'train' END AS role
FROM n, k, w
WHERE i BETWEEN 7 + 7 * fold AND 13 + 7 * fold
   OR (i < 7 + 7 * fold AND (wname = 'expanding' OR i >= 7 * fold))
