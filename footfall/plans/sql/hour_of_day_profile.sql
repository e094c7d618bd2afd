-- 24 rows: days with events, mean and largest distinct users of each hour of day.
WITH
-- @include _hourly
, days AS (SELECT COUNT(DISTINCT event_date) AS days FROM hourly),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT h.hour, d.days,
       CASE WHEN d.days > 0 THEN COALESCE(sum(x.user_count), 0) / d.days ELSE 0.0 END AS avg_users,
       COALESCE(max(x.user_count), 0) AS max_users
FROM hours h CROSS JOIN days d LEFT JOIN hourly x ON x.hour = h.hour
GROUP BY h.hour, d.days
