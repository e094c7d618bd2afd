-- Winners of the landed lines against the stored rows, key by key, per (year, week).
WITH
-- @include _typed_lines
, rebuilt AS (
  SELECT * FROM landed_lines
  QUALIFY row_number() OVER (PARTITION BY event_time, user_id ORDER BY
-- @include _winner_order
  ) = 1
)
SELECT COALESCE(r.year, s.year) AS year, COALESCE(r.week, s.week) AS week,
       COUNT(r.user_id) AS rebuilt_rows, COUNT(s.user_id) AS stored_rows,
       COUNT(*) FILTER (s.user_id IS NULL) AS only_rebuilt, COUNT(*) FILTER (r.user_id IS NULL) AS only_stored,
       COUNT(*) FILTER (r.user_id = s.user_id AND alike) AS same, COUNT(*) FILTER (r.user_id = s.user_id AND NOT alike) AS changed
FROM (SELECT r, s,
        r.event_type IS NOT DISTINCT FROM s.event_type AND r.product_id IS NOT DISTINCT FROM s.product_id
        AND r.category_id IS NOT DISTINCT FROM s.category_id AND r.category_code IS NOT DISTINCT FROM s.category_code
        AND r.brand IS NOT DISTINCT FROM s.brand AND r.price IS NOT DISTINCT FROM s.price
        AND r.user_session IS NOT DISTINCT FROM s.user_session AS alike
      FROM rebuilt r FULL JOIN event_store s
      ON r.event_time = s.event_time AND r.user_id = s.user_id AND r.year = s.year AND r.week = s.week)
GROUP BY 1, 2
