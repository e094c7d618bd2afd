-- Per stored (year, week): rows, distinct users, first and last event.
SELECT year, week, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM event_store GROUP BY 1, 2
