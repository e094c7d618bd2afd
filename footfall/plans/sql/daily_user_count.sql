-- Distinct non-null users per UTC date of the stored events.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       COUNT(DISTINCT user_id) AS user_count
FROM event_store
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1
