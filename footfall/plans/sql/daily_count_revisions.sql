-- Users by the source that first makes them active on a date, then running sums in arrival order.
WITH
-- @include _typed_lines
, active AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, user_id, NULL AS file_name, NULL AS landed_at, 0 AS landed FROM event_store
  UNION ALL
  SELECT CAST(timezone('UTC', event_time) AS DATE), user_id, source_file, landed_at, 1 FROM landed_lines
), firsts AS (
  SELECT * FROM active
  QUALIFY row_number() OVER (PARTITION BY event_date, user_id ORDER BY landed, landed_at, file_name) = 1
), added AS (
  SELECT event_date, file_name, landed_at, landed, COUNT(*) AS new_users FROM firsts GROUP BY ALL
)
SELECT event_date, file_name, landed_at, new_users,
       CAST(SUM(new_users) OVER (PARTITION BY event_date ORDER BY landed, landed_at, file_name) AS BIGINT) AS user_count
FROM added
