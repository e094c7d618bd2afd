-- Time and user of every stored event on 2019-12-29 (UTC), start included, end excluded.
SELECT event_time, user_id
FROM event_store
WHERE event_time >= TIMESTAMPTZ '2019-12-29 00:00:00+00'
  AND event_time < TIMESTAMPTZ '2019-12-30 00:00:00+00'
