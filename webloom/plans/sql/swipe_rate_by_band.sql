-- Per script-set band of a view's first load width: views, views with a left panel swipe, and swipes.
WITH t AS (
    SELECT DISTINCT ON (event_id) event_id, view_id, ts, event_type, touch.x AS x, touch.y AS y
    FROM ui_events WHERE area = 'panel' AND event_type IN ('touchstart', 'touchmove') AND ts IS NOT NULL
), s AS (
    SELECT *, last_value(CASE WHEN event_type = 'touchstart' THEN event_id END IGNORE NULLS) OVER (
        PARTITION BY view_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM t
), m AS (
    SELECT s.view_id, s.sid, s.event_id, s.ts, s.x, s.y, st.x AS sx, st.y AS sy
    FROM s JOIN t st ON st.event_id = s.sid WHERE s.event_type = 'touchmove'
), h AS (
    SELECT view_id, sid, event_id, ts FROM m
    WHERE x IS NOT NULL AND y IS NOT NULL AND sx IS NOT NULL AND sy IS NOT NULL AND abs(sy - y) < 20 AND sx - x > 50
), sw AS (
    SELECT view_id, count(*) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY sid ORDER BY ts, event_id) AS rn FROM h
    ) WHERE rn = 1 GROUP BY view_id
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
SELECT vb.band, count(*) AS views, count(sw.view_id) AS swipe_views, coalesce(sum(sw.n), 0) AS swipes
FROM vb LEFT JOIN sw ON sw.view_id = vb.view_id GROUP BY vb.band
