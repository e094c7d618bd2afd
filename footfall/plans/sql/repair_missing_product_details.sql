-- The merged table, with null categories and brands taken from the product's most frequent ones.
WITH
-- @include _typed_lines
, candidates AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
         user_session, year, week, source_file, landed_at FROM landed_lines
  UNION ALL
  SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
         user_session, year, week, NULL, NULL FROM event_store
), merged AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id ORDER BY
-- @include _winner_order
  ) = 1
), ids AS (
  SELECT product_id, category_id FROM merged WHERE category_id IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY COUNT(*) DESC, category_id) = 1
), codes AS (
  SELECT product_id, category_code FROM merged WHERE category_code IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY COUNT(*) DESC, category_code) = 1
), brands AS (
  SELECT product_id, brand FROM merged WHERE brand IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY COUNT(*) DESC, brand) = 1
)
SELECT event_time, event_type, m.product_id, COALESCE(m.category_id, i.category_id) AS category_id,
       COALESCE(m.category_code, c.category_code) AS category_code, COALESCE(m.brand, b.brand) AS brand,
       user_id, price, user_session, year, week
FROM merged m
LEFT JOIN ids i ON m.product_id = i.product_id
LEFT JOIN codes c ON m.product_id = c.product_id
LEFT JOIN brands b ON m.product_id = b.product_id
