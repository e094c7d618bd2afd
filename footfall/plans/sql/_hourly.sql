-- Shared CTE: exact hourly distinct users.
hourly AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
         CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour, COUNT(DISTINCT user_id) AS user_count
  FROM event_store WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
)
