-- Closed panel episodes in five duration buckets, with each bucket's share of all closed episodes.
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
), b AS (
    SELECT CASE WHEN duration_us < 1000000 THEN '0-1s' WHEN duration_us < 10000000 THEN '1-10s'
                WHEN duration_us < 60000000 THEN '10-60s' WHEN duration_us < 600000000 THEN '1-10min'
                ELSE '10min+' END AS bucket
    FROM ep WHERE duration_us IS NOT NULL
), names(bucket) AS (VALUES ('0-1s'), ('1-10s'), ('10-60s'), ('1-10min'), ('10min+')),
n AS (SELECT names.bucket, count(b.bucket) AS episodes FROM names LEFT JOIN b ON b.bucket = names.bucket GROUP BY names.bucket)
SELECT bucket, episodes, CASE WHEN sum(episodes) OVER () > 0 THEN episodes / sum(episodes) OVER () END AS share FROM n
