-- Per site: clicks, clicks a 600 ms hold per view accepts, and the share it swallows.
WITH RECURSIVE c AS (
    SELECT DISTINCT ON (event_id) event_id, view_id, page_id, ts FROM ui_events WHERE event_type = 'click' AND ts IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY ts, event_id) AS rn FROM c
), r AS (
    SELECT view_id, rn, event_id, page_id, ts, ts AS kept_at, true AS kept FROM o WHERE rn = 1
    UNION ALL
    SELECT o.view_id, o.rn, o.event_id, o.page_id, o.ts,
           CASE WHEN epoch_us(o.ts) - epoch_us(r.kept_at) >= 600000 THEN o.ts ELSE r.kept_at END,
           epoch_us(o.ts) - epoch_us(r.kept_at) >= 600000
    FROM r JOIN o ON o.view_id = r.view_id AND o.rn = r.rn + 1
), s AS (
    SELECT p.site_id, count(*) AS clicks, count(*) FILTER (WHERE r.kept) AS accepted
    FROM r JOIN site_pages p ON p.page_id = r.page_id GROUP BY p.site_id
)
SELECT site_id, clicks, accepted, (clicks - accepted) / clicks AS dropped_share FROM s
