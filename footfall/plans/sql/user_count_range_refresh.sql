-- Rows of the dates 2019-12-22 to 2019-12-31 in both collections after the range refresh.
WITH scope AS (
  SELECT event_time, user_id FROM event_store
  WHERE event_time >= TIMESTAMPTZ '2019-12-22 00:00:00+00' AND event_time < TIMESTAMPTZ '2020-01-01 00:00:00+00'
),
-- @include _both_counts
SELECT event_date, hour, user_count FROM both_counts
