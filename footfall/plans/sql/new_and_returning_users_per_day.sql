-- Per date: active users, first-time users and returning users.
WITH
-- @include _user_days
, firsts AS (SELECT user_id, min(d) AS first_d FROM ud GROUP BY 1)
SELECT ud.d AS event_date, COUNT(*) AS active_users,
       COUNT(*) FILTER (WHERE ud.d = f.first_d) AS new_users,
       COUNT(*) FILTER (WHERE ud.d > f.first_d) AS returning_users
FROM ud JOIN firsts f USING (user_id)
GROUP BY 1
