-- The clean event table: rows with an event time, one per event_id, with the UTC event date and lateness.
SELECT DISTINCT ON (event_id) *, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS event_date,
       epoch_us(received_at) - epoch_us(ts) AS lateness_us
FROM ui_events WHERE ts IS NOT NULL
