-- Products that most sessions hold together with each product.
WITH seen AS (
  SELECT DISTINCT user_session, product_id FROM event_store WHERE user_session IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, COUNT(*) AS sessions
  FROM seen a JOIN seen b ON a.user_session = b.user_session AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, related_product_id) AS place FROM pairs
)
SELECT product_id, related_product_id, CAST(place AS INTEGER) AS rank, sessions FROM ranked WHERE place <= 10
