-- Panel touch moves that complete a bottom swipe from the latest touch start; only the first per start counts.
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
    SELECT view_id, sid AS start_event_id, event_id, ts, sx - x AS dx, sy - y AS dy FROM m
    WHERE x IS NOT NULL AND y IS NOT NULL AND sx IS NOT NULL AND sy IS NOT NULL AND abs(sx - x) < 20 AND sy - y < -50
)
SELECT view_id, start_event_id, event_id, ts, 'bottom' AS side, dx, dy
FROM (SELECT *, row_number() OVER (PARTITION BY start_event_id ORDER BY ts, event_id) AS rn FROM h)
WHERE rn = 1
