-- Shared CTE: hourly rows and daily rows (hour null) over the rows of ``scope``.
both_counts AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
         CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour, COUNT(DISTINCT user_id) AS user_count
  FROM scope WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT CAST(timezone('UTC', event_time) AS DATE), CAST(NULL AS INTEGER), COUNT(DISTINCT user_id)
  FROM scope WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
)
