-- Every distinct non-null event time text with its UTC instant (null when invalid).
WITH
-- @include _typed_lines
SELECT DISTINCT event_time AS event_time_text, ts AS event_time_utc
FROM typed_lines WHERE event_time IS NOT NULL
