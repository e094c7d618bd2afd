-- Both collections after one-day refreshes of every date: equal to the full refresh.
WITH scope AS (SELECT event_time, user_id FROM event_store),
-- @include _both_counts
SELECT event_date, hour, user_count FROM both_counts
