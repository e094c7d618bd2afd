-- Each user's valid landed lines grouped into sessions split by 30 minutes or more of inactivity.
WITH
-- @include _typed_lines
, steps AS (
  SELECT user_id, event_time,
         CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM valid_lines WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, starts DESC
                              ROWS UNBOUNDED PRECEDING) AS session_no
  FROM steps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS events
FROM numbered GROUP BY user_id, session_no
