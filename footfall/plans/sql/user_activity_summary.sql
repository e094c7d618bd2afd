-- One profile row per user.
SELECT user_id, min(event_time) AS first_event, max(event_time) AS last_event,
       COUNT(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS active_days, COUNT(*) AS events,
       COUNT(DISTINCT user_session) AS sessions, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM event_store WHERE user_id IS NOT NULL
GROUP BY 1
