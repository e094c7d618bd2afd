-- One row per user active on each UTC date.
SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM event_store
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
