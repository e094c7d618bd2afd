-- Both collections after a full refresh: hourly rows and daily rows (hour null).
WITH scope AS (SELECT event_time, user_id FROM event_store),
-- @include _both_counts
SELECT event_date, hour, user_count FROM both_counts
