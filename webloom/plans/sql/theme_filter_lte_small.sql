-- Loads at or below the 'small' band of the site's theme; an open-ended 'small' keeps all, no 'small' keeps none.
WITH l AS (
    SELECT DISTINCT ON (e.event_id) e.event_id, e.viewport_w, p.site_id, s.theme_id
    FROM ui_events e JOIN site_pages p ON p.page_id = e.page_id LEFT JOIN sites s ON s.site_id = p.site_id
    WHERE e.event_type = 'load' AND e.ts IS NOT NULL AND e.viewport_w IS NOT NULL
), small AS (SELECT DISTINCT theme_id, hi FROM theme_breakpoints WHERE band = 'small')
SELECT l.event_id, l.site_id, l.viewport_w
FROM l JOIN small ON small.theme_id = l.theme_id
WHERE small.hi IS NULL OR l.viewport_w <= small.hi
