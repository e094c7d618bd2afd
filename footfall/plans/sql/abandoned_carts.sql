-- Products whose latest cart event of a user is 'cart'.
SELECT user_id, product_id, event_time AS carted_at, price
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY event_time DESC, event_type DESC, price DESC NULLS LAST
  ) AS place
  FROM event_store
  WHERE event_type IN ('cart', 'remove_from_cart', 'purchase') AND product_id IS NOT NULL
)
WHERE place = 1 AND event_type = 'cart'
