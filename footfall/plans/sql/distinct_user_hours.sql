-- One row per user active in each UTC date and hour.
SELECT DISTINCT user_id,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour
FROM event_store
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
