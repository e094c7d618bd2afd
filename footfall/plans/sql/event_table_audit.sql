-- The event table's four invariant checks with violation counts.
WITH t AS (SELECT *, timezone('UTC', event_time) AS u, CAST(timezone('UTC', event_time) AS DATE) AS d FROM event_store)
SELECT 'null_key' AS check_name, COUNT(*) FILTER (WHERE event_time IS NULL OR user_id IS NULL) AS violations FROM t
UNION ALL
SELECT 'duplicate_key', COUNT(*) FILTER (WHERE event_time IS NOT NULL AND user_id IS NOT NULL)
       - COUNT(DISTINCT (event_time, user_id)) FILTER (WHERE event_time IS NOT NULL AND user_id IS NOT NULL) FROM t
UNION ALL
SELECT 'bad_partition', COUNT(*) FILTER (WHERE NOT COALESCE(
         year = year(d) AND week = (dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1, false)) FROM t
UNION ALL
SELECT 'fractional_second', COUNT(*) FILTER (WHERE epoch_us(event_time) % 1000000 <> 0) FROM t
