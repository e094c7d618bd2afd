-- Category of each user's first event, with the purchases after it per category.
WITH ordered AS (
  SELECT user_id, split_part(category_code, '.', 1) AS category, event_type,
         row_number() OVER (
           PARTITION BY user_id
           ORDER BY event_time, COALESCE(event_type = 'purchase', FALSE), split_part(category_code, '.', 1) NULLS FIRST
         ) AS place
  FROM event_store
), later AS (
  SELECT user_id, category, COUNT(*) AS purchases FROM ordered WHERE place > 1 AND event_type = 'purchase' GROUP BY ALL
)
SELECT f.user_id, f.category AS first_category, l.category AS purchase_category, COALESCE(l.purchases, 0) AS purchases
FROM ordered f LEFT JOIN later l USING (user_id) WHERE f.place = 1
