-- Distinct users and stored rows per UTC date and event type as stored.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
       COUNT(DISTINCT user_id) AS user_count, COUNT(*) AS events
FROM event_store
WHERE event_time IS NOT NULL
GROUP BY 1, 2
