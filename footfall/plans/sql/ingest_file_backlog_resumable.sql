-- The stored table after merging landed files one at a time in arrival order (equal to one merge of all).
WITH
-- @include _typed_lines
, candidates AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
         user_session, year, week, source_file, landed_at FROM landed_lines
  UNION ALL
  SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
         user_session, year, week, NULL, NULL FROM event_store
)
SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
       user_session, year, week
FROM candidates
QUALIFY row_number() OVER (PARTITION BY event_time, user_id ORDER BY
-- @include _winner_order
) = 1
