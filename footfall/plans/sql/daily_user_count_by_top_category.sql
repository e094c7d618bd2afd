-- Distinct users per UTC date and top-level category (text before the first dot).
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       split_part(category_code, '.', 1) AS top_category,
       COUNT(DISTINCT user_id) AS user_count
FROM event_store
WHERE event_time IS NOT NULL
GROUP BY 1, 2
