-- Distinct users per calendar month of the UTC event date.
SELECT CAST(year(timezone('UTC', event_time)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', event_time)) AS INTEGER) AS month,
       COUNT(DISTINCT user_id) AS user_count
FROM event_store
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
