-- Purchases at four levels; a level's columns that it does not group by are null.
SELECT CASE grouping(event_date, top_category) WHEN 0 THEN 'date_category' WHEN 1 THEN 'date' WHEN 2 THEN 'category' ELSE 'total' END AS level,
       event_date, top_category,
       COUNT(*) AS purchases, COUNT(DISTINCT user_id) AS buyers, SUM(COALESCE(price, 0)) AS revenue
FROM (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, split_part(category_code, '.', 1) AS top_category, user_id, price
  FROM event_store WHERE event_type = 'purchase'
)
GROUP BY GROUPING SETS ((event_date, top_category), (event_date), (top_category), ())
HAVING COUNT(*) > 0
