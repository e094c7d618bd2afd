-- Per date, the hour with the most distinct users (earliest on a tie).
WITH
-- @include _hourly
SELECT event_date, hour AS peak_hour, user_count AS peak_users
FROM hourly
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY user_count DESC, hour) = 1
