-- Distinct valid feed rows with their event date.
SELECT DISTINCT *, CAST(time AS DATE) AS event_date FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND time IS NOT NULL
  AND action IN ('view', 'like') AND exp_group IN (0, 1, 2, 3)
