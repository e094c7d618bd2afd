-- Shared CTEs: every raw line typed and checked (typed_lines), and the valid ones with
-- their file's arrival (landed_lines). Zones covered: UTC, PST (Los Angeles rules), +HH:MM.
typed_raw AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} .+') THEN
      CASE
        WHEN substr(event_time, 21) = 'UTC'
          THEN timezone('UTC', try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'))
        WHEN substr(event_time, 21) = 'PST'
          THEN timezone('America/Los_Angeles', try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S'))
        WHEN regexp_full_match(substr(event_time, 21), '[+-][0-9]{2}:[0-9]{2}')
          THEN try_strptime(substr(event_time, 1, 19) || substr(event_time, 21), '%Y-%m-%d %H:%M:%S%z')
      END
    END AS ts,
    CASE WHEN regexp_full_match(user_id, '-?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(product_id, '-?[0-9]+') THEN TRY_CAST(product_id AS BIGINT) END AS pid,
    CASE WHEN regexp_full_match(category_id, '-?[0-9]+') THEN TRY_CAST(category_id AS BIGINT) END AS cid,
    CASE WHEN regexp_full_match(price, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END AS amount
  FROM event_csv
), typed_lines AS (
  SELECT *,
    CASE
      WHEN ts IS NULL THEN 'bad_event_time'
      WHEN uid IS NULL THEN 'bad_user_id'
      WHEN product_id IS NOT NULL AND pid IS NULL THEN 'bad_product_id'
      WHEN category_id IS NOT NULL AND cid IS NULL THEN 'bad_category_id'
      WHEN price IS NOT NULL AND amount IS NULL THEN 'bad_price'
    END AS reason,
    CAST(timezone('UTC', ts) AS DATE) AS line_date
  FROM typed_raw
), valid_lines AS (
  SELECT ts AS event_time, event_type, pid AS product_id, cid AS category_id, category_code, brand,
         uid AS user_id, amount AS price, user_session,
         CAST(year(line_date) AS INTEGER) AS year,
         CAST((dayofyear(line_date + CAST(6 - dayofweek(line_date) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week,
         source_file
  FROM typed_lines WHERE reason IS NULL
), landed_lines AS (
  SELECT v.*, f.landed_at FROM valid_lines v JOIN event_files f ON v.source_file = f.file_name
)
