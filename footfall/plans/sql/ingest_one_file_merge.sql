-- The stored table after upserting only the earliest landed file (ties: smallest name).
WITH
-- @include _typed_lines
, first_file AS (
  SELECT file_name FROM event_files ORDER BY landed_at, file_name LIMIT 1
), candidates AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
         user_session, year, week, source_file, landed_at
  FROM landed_lines WHERE source_file IN (SELECT file_name FROM first_file)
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
