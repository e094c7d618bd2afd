-- Raw lines occurring at least twice, with occurrences and distinct files.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       COUNT(*) AS occurrences, COUNT(DISTINCT source_file) AS files
FROM event_csv
GROUP BY ALL
HAVING COUNT(*) >= 2
