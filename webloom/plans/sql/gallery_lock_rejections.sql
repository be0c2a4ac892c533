-- Per gallery: open and close attempts, accepted ones, lock rejections and idle closes of the lightbox replay.
WITH RECURSIVE a AS (
    SELECT DISTINCT ON (event_id) event_id, view_id, gallery_ix, ts, href, page_id,
           CASE WHEN event_type = 'click' AND area = 'gallery' AND regexp_matches(href, '\.(jpg|gif|png|mp4)\z') THEN 'open'
                WHEN area = 'modal' AND (event_type = 'click' OR (event_type = 'keypress' AND key_code = 27)) THEN 'close' END AS kind
    FROM ui_events WHERE ts IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY view_id, gallery_ix ORDER BY ts, event_id) AS rn FROM a WHERE kind IS NOT NULL
), r AS (
    SELECT view_id, gallery_ix, rn, event_id, ts, kind, href, page_id,
           CASE WHEN kind = 'open' THEN 'accepted' ELSE 'idle' END AS status,
           CASE WHEN kind = 'open' THEN ts END AS lock_at,
           kind = 'open' AS shown
    FROM o WHERE rn = 1
    UNION ALL
    SELECT n.view_id, n.gallery_ix, n.rn, n.event_id, n.ts, n.kind, n.href, n.page_id, x.status,
           CASE WHEN x.status = 'accepted' THEN n.ts ELSE r.lock_at END,
           CASE WHEN x.status = 'accepted' THEN n.kind = 'open' ELSE r.shown END
    FROM r JOIN o n ON n.view_id = r.view_id AND n.gallery_ix IS NOT DISTINCT FROM r.gallery_ix AND n.rn = r.rn + 1,
    LATERAL (SELECT CASE WHEN r.lock_at IS NOT NULL AND epoch_us(n.ts) - epoch_us(r.lock_at) < 600000 THEN 'locked'
                         WHEN n.kind = 'open' OR r.shown THEN 'accepted' ELSE 'idle' END AS status) x
)
SELECT view_id, gallery_ix,
       count(*) FILTER (WHERE kind = 'open') AS open_attempts,
       count(*) FILTER (WHERE kind = 'close') AS close_attempts,
       count(*) FILTER (WHERE kind = 'open' AND status = 'accepted') AS opens_accepted,
       count(*) FILTER (WHERE kind = 'close' AND status = 'accepted') AS closes_accepted,
       count(*) FILTER (WHERE status = 'locked') AS locked,
       count(*) FILTER (WHERE status = 'idle') AS idle_closes
FROM r GROUP BY view_id, gallery_ix
