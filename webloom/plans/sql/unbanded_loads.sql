-- Per site: loads, loads without a width, and loads whose width no band of the site's theme holds.
WITH l AS (
    SELECT DISTINCT ON (e.event_id) e.event_id, e.viewport_w, p.site_id, s.theme_id
    FROM ui_events e JOIN site_pages p ON p.page_id = e.page_id LEFT JOIN sites s ON s.site_id = p.site_id
    WHERE e.event_type = 'load' AND e.ts IS NOT NULL
), tb AS (SELECT DISTINCT theme_id, band, lo, hi FROM theme_breakpoints)
SELECT site_id, count(*) AS loads,
       count(*) FILTER (WHERE viewport_w IS NULL) AS no_width,
       count(*) FILTER (WHERE viewport_w IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM tb WHERE tb.theme_id = l.theme_id
             AND (tb.lo IS NULL OR l.viewport_w >= tb.lo) AND (tb.hi IS NULL OR l.viewport_w <= tb.hi))) AS unbanded
FROM l GROUP BY site_id
