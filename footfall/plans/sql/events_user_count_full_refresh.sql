-- Hourly and daily distinct users over the shared events table (ts read as UTC, whole seconds).
WITH scope AS (SELECT timezone('UTC', date_trunc('second', ts)) AS event_time, user_id FROM events WHERE ts IS NOT NULL),
-- @include _both_counts
SELECT event_date, hour, user_count FROM both_counts
