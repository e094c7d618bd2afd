-- Per date: daily users between the largest and the summed hourly counts.
WITH
-- @include _hourly
, daily AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, COUNT(DISTINCT user_id) AS daily_users
  FROM event_store WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
), h AS (SELECT event_date, max(user_count) AS mx, sum(user_count) AS sm FROM hourly GROUP BY 1)
SELECT event_date, daily_users, mx AS max_hourly_users, CAST(sm AS BIGINT) AS sum_hourly_users,
       mx <= daily_users AND daily_users <= sm AS consistent
FROM daily JOIN h USING (event_date)
