-- Users by the Sunday-start week of their first event, counted in each later active week.
WITH
-- @include _user_days
, uw AS (SELECT DISTINCT user_id, d - CAST(dayofweek(d) AS INTEGER) AS wk FROM ud),
cohorts AS (SELECT user_id, min(wk) AS cohort_week FROM uw GROUP BY 1),
counts AS (
  SELECT c.cohort_week, CAST((uw.wk - c.cohort_week) // 7 AS INTEGER) AS weeks_since, COUNT(*) AS users
  FROM uw JOIN cohorts c USING (user_id) GROUP BY 1, 2
)
SELECT cohort_week, weeks_since, users,
       max(users) FILTER (WHERE weeks_since = 0) OVER (PARTITION BY cohort_week) AS cohort_size
FROM counts
