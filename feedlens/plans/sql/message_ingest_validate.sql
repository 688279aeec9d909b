-- Distinct valid message rows with their event date.
SELECT DISTINCT *, CAST(time AS DATE) AS event_date FROM message_actions
WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL AND time IS NOT NULL AND exp_group IN (0, 1, 2, 3)
