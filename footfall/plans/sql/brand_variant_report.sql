-- Brands written in several forms that differ only by case or surrounding white space.
SELECT lower(trim(brand)) AS normalized, COUNT(DISTINCT brand) AS forms, COUNT(*) AS lines
FROM event_csv WHERE brand IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT brand) >= 2
