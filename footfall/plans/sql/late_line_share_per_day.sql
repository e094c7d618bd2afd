-- Valid lines per event date by how many days later the date is that their file covers.
WITH
-- @include _typed_lines
, lags AS (
  SELECT CAST(timezone('UTC', v.event_time) AS DATE) AS event_date,
         date_diff('day', CAST(timezone('UTC', v.event_time) AS DATE), f.covers_date) AS lag, COUNT(*) AS n
  FROM valid_lines v JOIN event_files f ON v.source_file = f.file_name
  GROUP BY ALL
)
SELECT event_date, SUM(n)::BIGINT AS lines, COALESCE(SUM(n) FILTER (lag > 0), 0)::BIGINT AS late_lines,
       COALESCE(SUM(n) FILTER (lag > 0), 0) / SUM(n) AS late_share, map(list(lag), list(n)) AS lines_by_lag
FROM lags GROUP BY event_date
