-- Per listed file: lines, invalid, late and early lines, repeated lines, landed late.
WITH
-- @include _typed_lines
, per_file AS (
  SELECT source_file, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS invalid_lines,
         COUNT(*) FILTER (WHERE reason IS NULL AND line_date < f.covers_date) AS late_lines,
         COUNT(*) FILTER (WHERE reason IS NULL AND line_date > f.covers_date) AS early_lines,
         COUNT(*) - COUNT(DISTINCT (event_time, event_type, product_id, category_id, category_code, brand,
                                    price, user_id, user_session)) AS repeated_lines
  FROM typed_lines t JOIN event_files f ON t.source_file = f.file_name
  GROUP BY 1
)
SELECT f.file_name, COALESCE(p.lines, 0) AS lines, COALESCE(p.invalid_lines, 0) AS invalid_lines,
       COALESCE(p.late_lines, 0) AS late_lines, COALESCE(p.early_lines, 0) AS early_lines,
       COALESCE(p.repeated_lines, 0) AS repeated_lines,
       f.landed_at >= timezone('UTC', CAST(f.covers_date + 2 AS TIMESTAMP)) AS landed_late
FROM event_files f LEFT JOIN per_file p ON p.source_file = f.file_name
