-- Time and user of every stored event.
SELECT event_time, user_id FROM event_store
