-- Loads per site in each band of its theme (0 when none), plus one null-band row per site with loads in no band.
WITH l AS (
    SELECT DISTINCT ON (e.event_id) e.event_id, e.viewport_w, p.site_id, s.theme_id
    FROM ui_events e JOIN site_pages p ON p.page_id = e.page_id LEFT JOIN sites s ON s.site_id = p.site_id
    WHERE e.event_type = 'load' AND e.ts IS NOT NULL AND e.viewport_w IS NOT NULL
), tb AS (SELECT DISTINCT theme_id, band, lo, hi FROM theme_breakpoints),
counts AS (
    SELECT l.site_id, tb.band, count(*) AS n FROM l
    LEFT JOIN tb ON tb.theme_id = l.theme_id
        AND (tb.lo IS NULL OR l.viewport_w >= tb.lo) AND (tb.hi IS NULL OR l.viewport_w <= tb.hi)
    GROUP BY l.site_id, tb.band
), grid AS (SELECT s.site_id, tb.band FROM sites s JOIN tb ON tb.theme_id = s.theme_id)
SELECT g.site_id, g.band, coalesce(c.n, 0) AS loads
FROM grid g LEFT JOIN counts c ON c.site_id = g.site_id AND c.band = g.band
UNION ALL
SELECT site_id, band, n FROM counts WHERE band IS NULL
