-- Per site and UTC day of a view's first event: views, panel opens, lightbox image views, left swipes and swallowed repeat clicks.
WITH RECURSIVE ep_e AS (
    SELECT DISTINCT ON (event_id) * FROM ui_events WHERE ts IS NOT NULL AND event_type IN ('click', 'touchend')
), ep_x AS (
    SELECT e.event_id, e.view_id, e.ts,
           CASE WHEN e.event_type = 'click' AND e.href = '#' || coalesce(s.panel_id, 'menu')
                    THEN CASE WHEN e.area = 'panel' THEN 'hide' ELSE 'toggle' END
                WHEN e.area = 'page' THEN 'hide' END AS act
    FROM ep_e e LEFT JOIN site_pages sp ON sp.page_id = e.page_id LEFT JOIN sites s ON s.site_id = sp.site_id
), ep_a AS (
    SELECT *, sum(CASE WHEN act = 'hide' THEN 1 ELSE 0 END) OVER (
        PARTITION BY view_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS seg
    FROM ep_x WHERE act IS NOT NULL
), ep_v AS (
    SELECT *, sum(CASE WHEN act = 'toggle' THEN 1 ELSE 0 END) OVER (
        PARTITION BY view_id, seg ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) % 2 = 1 AS vis
    FROM ep_a
), ep_d AS (
    SELECT *, lag(vis, 1, false) OVER (PARTITION BY view_id ORDER BY ts, event_id) AS was FROM ep_v
), opens AS (
    SELECT view_id, count(*) AS n FROM ep_d WHERE vis AND NOT was GROUP BY view_id
), sw_t AS (
    SELECT DISTINCT ON (event_id) event_id, view_id, ts, event_type, touch.x AS x, touch.y AS y
    FROM ui_events WHERE area = 'panel' AND event_type IN ('touchstart', 'touchmove') AND ts IS NOT NULL
), sw_s AS (
    SELECT *, last_value(CASE WHEN event_type = 'touchstart' THEN event_id END IGNORE NULLS) OVER (
        PARTITION BY view_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM sw_t
), sw_h AS (
    SELECT s.view_id, s.sid, s.event_id, s.ts FROM sw_s s JOIN sw_t st ON st.event_id = s.sid
    WHERE s.event_type = 'touchmove' AND s.x IS NOT NULL AND s.y IS NOT NULL AND st.x IS NOT NULL AND st.y IS NOT NULL
      AND abs(st.y - s.y) < 20 AND st.x - s.x > 50
), swipes AS (
    SELECT view_id, count(*) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY sid ORDER BY ts, event_id) AS rn FROM sw_h
    ) WHERE rn = 1 GROUP BY view_id
), lb_a AS (
    SELECT DISTINCT ON (event_id) event_id, view_id, gallery_ix, ts,
           CASE WHEN event_type = 'click' AND area = 'gallery' AND regexp_matches(href, '\.(jpg|gif|png|mp4)\z') THEN 'open'
                WHEN area = 'modal' AND (event_type = 'click' OR (event_type = 'keypress' AND key_code = 27)) THEN 'close' END AS kind
    FROM ui_events WHERE ts IS NOT NULL
), lb_o AS (
    SELECT *, row_number() OVER (PARTITION BY view_id, gallery_ix ORDER BY ts, event_id) AS rn FROM lb_a WHERE kind IS NOT NULL
), lb_r AS (
    SELECT view_id, gallery_ix, rn, kind, CASE WHEN kind = 'open' THEN 'accepted' ELSE 'idle' END AS status,
           CASE WHEN kind = 'open' THEN ts END AS lock_at, kind = 'open' AS shown
    FROM lb_o WHERE rn = 1
    UNION ALL
    SELECT n.view_id, n.gallery_ix, n.rn, n.kind, x.status,
           CASE WHEN x.status = 'accepted' THEN n.ts ELSE r.lock_at END,
           CASE WHEN x.status = 'accepted' THEN n.kind = 'open' ELSE r.shown END
    FROM lb_r r JOIN lb_o n ON n.view_id = r.view_id AND n.gallery_ix IS NOT DISTINCT FROM r.gallery_ix AND n.rn = r.rn + 1,
    LATERAL (SELECT CASE WHEN r.lock_at IS NOT NULL AND epoch_us(n.ts) - epoch_us(r.lock_at) < 600000 THEN 'locked'
                         WHEN n.kind = 'open' OR r.shown THEN 'accepted' ELSE 'idle' END AS status) x
), images AS (
    SELECT view_id, count(*) AS n FROM lb_r WHERE kind = 'open' AND status = 'accepted' GROUP BY view_id
), th_o AS (
    SELECT event_id, view_id, ts, row_number() OVER (PARTITION BY view_id ORDER BY ts, event_id) AS rn
    FROM (SELECT DISTINCT ON (event_id) event_id, view_id, ts FROM ui_events WHERE event_type = 'click' AND ts IS NOT NULL)
), th_r AS (
    SELECT view_id, rn, ts AS kept_at, true AS kept FROM th_o WHERE rn = 1
    UNION ALL
    SELECT o.view_id, o.rn,
           CASE WHEN epoch_us(o.ts) - epoch_us(r.kept_at) >= 600000 THEN o.ts ELSE r.kept_at END,
           epoch_us(o.ts) - epoch_us(r.kept_at) >= 600000
    FROM th_r r JOIN th_o o ON o.view_id = r.view_id AND o.rn = r.rn + 1
), dropped AS (
    SELECT view_id, count(*) FILTER (WHERE NOT kept) AS n FROM th_r GROUP BY view_id
), views AS (
    SELECT v.view_id, p.site_id, DATE '1970-01-01' + CAST(epoch_us(v.first_ts) // 86400000000 AS INTEGER) AS day
    FROM (
        SELECT view_id, min(ts) AS first_ts, first(page_id ORDER BY page_id NULLS LAST) AS page_id
        FROM ui_events WHERE ts IS NOT NULL GROUP BY view_id
    ) v JOIN site_pages p ON p.page_id = v.page_id
)
SELECT v.site_id, v.day, count(*) AS views,
       coalesce(sum(o.n), 0) AS panel_opens, coalesce(sum(i.n), 0) AS image_views,
       coalesce(sum(s.n), 0) AS swipes, coalesce(sum(d.n), 0) AS dropped_clicks
FROM views v LEFT JOIN opens o ON o.view_id = v.view_id LEFT JOIN images i ON i.view_id = v.view_id
LEFT JOIN swipes s ON s.view_id = v.view_id LEFT JOIN dropped d ON d.view_id = v.view_id
GROUP BY v.site_id, v.day
