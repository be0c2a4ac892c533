-- Panel episodes with every hide on: besides page clicks and touchends, a navigating panel link, Escape and a left swipe hide the panel.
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
    SELECT sid, event_id, ts FROM m
    WHERE x IS NOT NULL AND y IS NOT NULL AND sx IS NOT NULL AND sy IS NOT NULL AND abs(sy - y) < 20 AND sx - x > 50
), sw AS (
    SELECT event_id FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY ts, event_id) AS rn FROM h) WHERE rn = 1
), e AS (
    SELECT DISTINCT ON (event_id) * FROM ui_events
    WHERE ts IS NOT NULL AND event_type IN ('click', 'touchend', 'keydown', 'touchmove')
), y AS (
    SELECT e.*, '#' || coalesce(st.panel_id, 'menu') AS panel_href FROM e
    LEFT JOIN site_pages sp ON sp.page_id = e.page_id LEFT JOIN sites st ON st.site_id = sp.site_id
), x AS (
    SELECT event_id, view_id, ts,
           CASE WHEN event_type = 'click' AND href = panel_href THEN CASE WHEN area = 'panel' THEN 'hide' ELSE 'toggle' END
                WHEN event_type IN ('click', 'touchend') AND area = 'page' THEN 'hide'
                WHEN event_type = 'click' AND area = 'panel' AND href IS NOT NULL AND href NOT IN ('', '#') THEN 'hide'
                WHEN event_type = 'keydown' AND key_code = 27 THEN 'hide'
                WHEN event_id IN (SELECT event_id FROM sw) THEN 'hide' END AS act
    FROM y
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
)
SELECT view_id, event_id AS open_event_id, ts AS opened_at, close_id AS close_event_id, close_ts AS closed_at,
       epoch_us(close_ts) - epoch_us(ts) AS duration_us
FROM ch WHERE vis
