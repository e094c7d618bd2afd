-- Distinct sessions, distinct users and rows per UTC date.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, COUNT(DISTINCT user_session) AS sessions,
       COUNT(DISTINCT user_id) AS users, COUNT(*) AS events
FROM event_store WHERE event_time IS NOT NULL
GROUP BY 1
