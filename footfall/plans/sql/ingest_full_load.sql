-- The event table rebuilt from every landed file: one row per key, later file first,
-- then the greatest values (null lowest).
WITH
-- @include _typed_lines
SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
       user_session, year, week
FROM landed_lines
QUALIFY row_number() OVER (PARTITION BY event_time, user_id ORDER BY
-- @include _winner_order
) = 1
