-- Partitions of the valid landed lines, with lines, distinct keys and whether they are stored.
WITH
-- @include _typed_lines
, parts AS (SELECT DISTINCT year, week FROM event_store)
SELECT v.year, v.week, COUNT(*) AS lines, COUNT(DISTINCT (v.event_time, v.user_id)) AS keys,
       bool_or(p.year IS NOT NULL) AS existing
FROM valid_lines v LEFT JOIN parts p ON v.year = p.year AND v.week = p.week
GROUP BY 1, 2
