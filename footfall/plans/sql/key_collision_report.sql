-- Keys that valid lines give with two or more distinct value sets.
WITH
-- @include _typed_lines
SELECT event_time, user_id, COUNT(*) AS lines,
       COUNT(DISTINCT (event_type, product_id, category_id, category_code, brand, price, user_session)) AS variants,
       COUNT(DISTINCT source_file) AS files
FROM valid_lines
GROUP BY 1, 2
HAVING COUNT(DISTINCT (event_type, product_id, category_id, category_code, brand, price, user_session)) >= 2
