-- Each UTC date with events: calendar parts, US week, partition and day bounds.
WITH dates AS (SELECT DISTINCT CAST(timezone('UTC', event_time) AS DATE) AS d FROM event_store WHERE event_time IS NOT NULL)
SELECT d AS event_date, CAST(year(d) AS INTEGER) AS year,
       CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       timezone('UTC', CAST(d AS TIMESTAMP)) AS day_start, timezone('UTC', CAST(d + 1 AS TIMESTAMP)) AS day_end
FROM dates
