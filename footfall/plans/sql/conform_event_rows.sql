-- Every valid raw line as a typed event row, before any de-duplication.
WITH
-- @include _typed_lines
SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price,
       user_session, year, week, source_file
FROM valid_lines
