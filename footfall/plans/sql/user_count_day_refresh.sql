-- The run date's rows in both collections after its one-day refresh.
WITH scope AS (
  SELECT event_time, user_id FROM event_store
  WHERE event_time >= TIMESTAMPTZ '2019-12-29 00:00:00+00' AND event_time < TIMESTAMPTZ '2019-12-30 00:00:00+00'
),
-- @include _both_counts
SELECT event_date, hour, user_count FROM both_counts
