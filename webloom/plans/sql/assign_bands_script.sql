-- Every width reading with each band of the script set holding it; readings in no band keep one row with a null band.
WITH w AS (
    SELECT DISTINCT ON (event_id) event_id, view_id, viewport_w
    FROM ui_events WHERE event_type IN ('load', 'resize') AND ts IS NOT NULL
), b(band, lo, hi) AS (
    VALUES ('xxsmall', NULL, 360), ('xsmall', 361, 480), ('small', 481, 736), ('medium', 737, 980),
           ('large', 981, 1280), ('xlarge', 1281, 1680), ('default', 1681, NULL)
)
SELECT w.event_id, w.view_id, w.viewport_w, b.band
FROM w LEFT JOIN b ON (b.lo IS NULL OR w.viewport_w >= b.lo) AND (b.hi IS NULL OR w.viewport_w <= b.hi)
