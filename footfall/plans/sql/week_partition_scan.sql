-- Time and user of every stored event in partition year 2019, week 1.
SELECT event_time, user_id FROM event_store WHERE year = 2019 AND week = 1
