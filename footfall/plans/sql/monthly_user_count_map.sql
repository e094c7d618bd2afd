-- Per calendar month, a map from day of month (unpadded text) to that day's distinct users.
WITH daily AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS d, COUNT(DISTINCT user_id) AS n
  FROM event_store
  WHERE event_time IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1
)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       map_from_entries(list(struct_pack(k := CAST(day(d) AS VARCHAR), v := n) ORDER BY d)) AS user_count
FROM daily
GROUP BY 1, 2
