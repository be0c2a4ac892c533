-- Clicks on panel links that navigate (not empty, '#' or '#<panel id>'), with the window and the time the page leaves.
WITH c AS (
    SELECT DISTINCT ON (event_id) * FROM ui_events
    WHERE event_type = 'click' AND area = 'panel' AND ts IS NOT NULL
), x AS (
    SELECT c.*, coalesce(s.panel_id, 'menu') AS p FROM c
    LEFT JOIN site_pages sp ON sp.page_id = c.page_id LEFT JOIN sites s ON s.site_id = sp.site_id
)
SELECT event_id, view_id, href, CASE WHEN target = '_blank' THEN 'new_window' ELSE 'same_window' END AS "window",
       ts + INTERVAL 10 MILLISECOND AS leaves_at
FROM x WHERE href IS NOT NULL AND href NOT IN ('', '#') AND href <> '#' || p
