landed_at DESC NULLS LAST, source_file DESC NULLS LAST, event_type DESC NULLS LAST,
product_id DESC NULLS LAST, category_id DESC NULLS LAST, category_code DESC NULLS LAST,
brand DESC NULLS LAST, price DESC NULLS LAST, user_session DESC NULLS LAST
