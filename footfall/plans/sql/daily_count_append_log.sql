-- Daily collection after a full publish and a plain append of the run date's recount.
WITH daily AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, COUNT(DISTINCT user_id) AS user_count
  FROM event_store WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
)
SELECT * FROM daily UNION ALL SELECT * FROM daily WHERE event_date = DATE '2019-12-29'
