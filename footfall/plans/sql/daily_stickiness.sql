-- Daily users over users of the trailing thirty dates, per date with events.
WITH
-- @include _user_days
, daily AS (SELECT d AS event_date, COUNT(*) AS daily_users FROM ud GROUP BY 1),
monthly AS (
  SELECT c.event_date, COUNT(DISTINCT ud.user_id) AS monthly_users
  FROM daily c JOIN ud ON ud.d BETWEEN c.event_date - 29 AND c.event_date GROUP BY 1
)
SELECT event_date, daily_users, monthly_users, daily_users / monthly_users AS stickiness
FROM daily JOIN monthly USING (event_date)
