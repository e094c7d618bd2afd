-- Both collections after rebuilding the table from every landed file and counting it.
WITH
-- @include _typed_lines
, scope AS (SELECT DISTINCT event_time, user_id FROM landed_lines),
-- @include _both_counts
SELECT event_date, hour, user_count FROM both_counts
