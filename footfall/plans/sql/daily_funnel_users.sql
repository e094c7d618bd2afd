-- Per date: viewers, carters, buyers, and users who both viewed and purchased.
WITH per_user AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, user_id,
         bool_or(event_type = 'view') AS v, bool_or(event_type = 'cart') AS c, bool_or(event_type = 'purchase') AS p
  FROM event_store WHERE event_time IS NOT NULL GROUP BY 1, 2
)
SELECT event_date,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND v) AS viewers,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND c) AS carters,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND p) AS buyers,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND v AND p) AS view_and_buy
FROM per_user GROUP BY 1
