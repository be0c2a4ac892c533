-- Per view: width readings whose script-set band differs from the previous reading's, with the first and last band.
WITH w AS (
    SELECT DISTINCT ON (event_id) event_id, view_id, ts, viewport_w FROM ui_events
    WHERE event_type IN ('load', 'resize') AND ts IS NOT NULL AND viewport_w IS NOT NULL
), b AS (
    SELECT *, CASE WHEN viewport_w <= 360 THEN 'xxsmall'
                   WHEN viewport_w >= 361 AND viewport_w <= 480 THEN 'xsmall'
                   WHEN viewport_w >= 481 AND viewport_w <= 736 THEN 'small'
                   WHEN viewport_w >= 737 AND viewport_w <= 980 THEN 'medium'
                   WHEN viewport_w >= 981 AND viewport_w <= 1280 THEN 'large'
                   WHEN viewport_w >= 1281 AND viewport_w <= 1680 THEN 'xlarge'
                   WHEN viewport_w >= 1681 THEN 'default' END AS band
    FROM w
), l AS (
    SELECT *, lag(band) OVER win AS prev, row_number() OVER win AS rn
    FROM b WINDOW win AS (PARTITION BY view_id ORDER BY ts, event_id)
), agg AS (
    SELECT view_id, count(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM band) AS transitions,
           list(band ORDER BY ts, event_id) AS bands
    FROM l GROUP BY view_id
)
SELECT view_id, transitions, bands[1] AS first_band, bands[-1] AS last_band FROM agg WHERE transitions > 0
