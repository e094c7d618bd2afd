-- Distinct users per UTC date, hour and event type as stored.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
       event_type, COUNT(DISTINCT user_id) AS user_count
FROM event_store
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
