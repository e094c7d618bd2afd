-- Distinct users per stored (year, week) partition.
SELECT year, week, COUNT(DISTINCT user_id) AS user_count
FROM event_store
WHERE user_id IS NOT NULL
GROUP BY 1, 2
