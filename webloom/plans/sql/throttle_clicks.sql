-- Clicks kept by a 600 ms hold per view that runs from the last kept click.
WITH RECURSIVE o AS (
    SELECT event_id, view_id, ts, row_number() OVER (PARTITION BY view_id ORDER BY ts, event_id) AS rn
    FROM (SELECT DISTINCT ON (event_id) event_id, view_id, ts FROM ui_events WHERE event_type = 'click' AND ts IS NOT NULL)
), r AS (
    SELECT view_id, rn, event_id, ts, ts AS kept_at, true AS kept FROM o WHERE rn = 1
    UNION ALL
    SELECT o.view_id, o.rn, o.event_id, o.ts,
           CASE WHEN epoch_us(o.ts) - epoch_us(r.kept_at) >= 600000 THEN o.ts ELSE r.kept_at END,
           epoch_us(o.ts) - epoch_us(r.kept_at) >= 600000
    FROM r JOIN o ON o.view_id = r.view_id AND o.rn = r.rn + 1
)
SELECT event_id, view_id, ts FROM r WHERE kept
