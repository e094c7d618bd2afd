-- Shared CTEs: UTC date and hour of every stored event with a user.
acts AS (
  SELECT user_id, timezone('UTC', event_time) AS t, CAST(timezone('UTC', event_time) AS DATE) AS d,
         CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS h
  FROM event_store WHERE event_time IS NOT NULL AND user_id IS NOT NULL
), ud AS (SELECT DISTINCT user_id, d FROM acts),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS event_date FROM ud)
