-- Per script-set band of a view's first load width: views, views with a panel episode, and their share.
WITH e AS (
    SELECT DISTINCT ON (event_id) * FROM ui_events WHERE ts IS NOT NULL AND event_type IN ('click', 'touchend')
), x AS (
    SELECT e.event_id, e.view_id, e.ts,
           CASE WHEN e.event_type = 'click' AND e.href = '#' || coalesce(s.panel_id, 'menu')
                    THEN CASE WHEN e.area = 'panel' THEN 'hide' ELSE 'toggle' END
                WHEN e.area = 'page' THEN 'hide' END AS act
    FROM e LEFT JOIN site_pages sp ON sp.page_id = e.page_id LEFT JOIN sites s ON s.site_id = sp.site_id
), a AS (
    SELECT *, sum(CASE WHEN act = 'hide' THEN 1 ELSE 0 END) OVER (
        PARTITION BY view_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS seg
    FROM x WHERE act IS NOT NULL
), v AS (
    SELECT *, sum(CASE WHEN act = 'toggle' THEN 1 ELSE 0 END) OVER (
        PARTITION BY view_id, seg ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) % 2 = 1 AS vis
    FROM a
), d AS (
    SELECT *, lag(vis, 1, false) OVER (PARTITION BY view_id ORDER BY ts, event_id) AS was FROM v
), ch AS (
    SELECT *, lead(event_id) OVER w AS close_id, lead(ts) OVER w AS close_ts
    FROM d WHERE vis <> was WINDOW w AS (PARTITION BY view_id ORDER BY ts, event_id)
), ep AS (
    SELECT view_id, event_id AS open_event_id, epoch_us(close_ts) - epoch_us(ts) AS duration_us FROM ch WHERE vis
), vb AS (
    SELECT v.view_id, CASE WHEN f.w <= 360 THEN 'xxsmall' WHEN f.w >= 361 AND f.w <= 480 THEN 'xsmall'
                           WHEN f.w >= 481 AND f.w <= 736 THEN 'small' WHEN f.w >= 737 AND f.w <= 980 THEN 'medium'
                           WHEN f.w >= 981 AND f.w <= 1280 THEN 'large' WHEN f.w >= 1281 AND f.w <= 1680 THEN 'xlarge'
                           WHEN f.w >= 1681 THEN 'default' END AS band
    FROM (SELECT DISTINCT view_id FROM ui_events) v
    LEFT JOIN (
        SELECT view_id, list(viewport_w ORDER BY ts, event_id)[1] AS w FROM ui_events
        WHERE event_type = 'load' AND ts IS NOT NULL AND viewport_w IS NOT NULL GROUP BY view_id
    ) f ON f.view_id = v.view_id
)
SELECT vb.band, count(*) AS views, count(o.view_id) AS opened, count(o.view_id) / count(*) AS share
FROM vb LEFT JOIN (SELECT DISTINCT view_id FROM ep) o ON o.view_id = vb.view_id
GROUP BY vb.band
