-- Width readings (load and resize events with an event time, each event once) kept by one band condition of the stylesheet set.
SELECT DISTINCT ON (event_id) event_id, view_id, viewport_w
FROM ui_events
WHERE event_type IN ('load', 'resize') AND ts IS NOT NULL AND viewport_w IS NOT NULL AND viewport_w >= 737 AND viewport_w <= 1152
