-- Hourly distinct users with the hour's start instant and calendar parts.
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start,
       CAST(year(timezone('UTC', event_time)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', event_time)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', event_time)) AS INTEGER) AS day,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
       COUNT(DISTINCT user_id) AS user_count
FROM event_store
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
