-- Raw lines that cannot enter the event table, with the first failing check.
WITH
-- @include _typed_lines
SELECT source_file, event_time, user_id, product_id, category_id, price, reason
FROM typed_lines WHERE reason IS NOT NULL
