-- For every key the landed files bring: insert, update or unchanged, and the winning file.
WITH
-- @include _typed_lines
, winners AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id ORDER BY
-- @include _winner_order
  ) = 1
)
SELECT w.event_time, w.user_id,
  CASE
    WHEN s.user_id IS NULL THEN 'insert'
    WHEN w.event_type IS NOT DISTINCT FROM s.event_type AND w.product_id IS NOT DISTINCT FROM s.product_id
     AND w.category_id IS NOT DISTINCT FROM s.category_id AND w.category_code IS NOT DISTINCT FROM s.category_code
     AND w.brand IS NOT DISTINCT FROM s.brand AND w.price IS NOT DISTINCT FROM s.price
     AND w.user_session IS NOT DISTINCT FROM s.user_session THEN 'unchanged'
    ELSE 'update'
  END AS action,
  w.source_file AS winning_file
FROM winners w LEFT JOIN event_store s ON w.event_time = s.event_time AND w.user_id = s.user_id
