-- Distinct users active in the trailing 30 dates ending on each date, every date listed.
WITH
-- @include _user_days
SELECT c.event_date, COUNT(DISTINCT ud.user_id) AS user_count
FROM cal c LEFT JOIN ud ON ud.d BETWEEN c.event_date - 29 AND c.event_date
GROUP BY 1
