-- A copy of the stored table.
SELECT event_time, event_type, product_id, category_id, category_code, brand, user_id, price, user_session, year, week FROM event_store
