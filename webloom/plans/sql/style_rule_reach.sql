-- Per style rule: loads (non-null width) on sites of its theme, loads its @media condition matches when read
-- as text (a comma means either part; every min-width and max-width of a part must hold), and their share.
WITH media AS (
WITH tb AS (SELECT DISTINCT theme_id, band, lo, hi FROM theme_breakpoints),
r AS (
    SELECT rule_id, theme_id, query,
           CASE WHEN query IS NULL THEN NULL
                WHEN starts_with(query, '>=') THEN 'gte' WHEN starts_with(query, '<=') THEN 'lte'
                WHEN starts_with(query, '>') THEN 'gt' WHEN starts_with(query, '<') THEN 'lt'
                WHEN starts_with(query, '!') THEN 'not' ELSE 'eq' END AS op
    FROM style_rules
), r2 AS (
    SELECT *, CASE WHEN op IN ('gte', 'lte') THEN substr(query, 3)
                   WHEN op IN ('gt', 'lt', 'not') THEN substr(query, 2) ELSE query END AS band
    FROM r
), j AS (
    SELECT r2.*, tb.lo, tb.hi, tb.band IS NOT NULL AS found
    FROM r2 LEFT JOIN tb ON tb.theme_id = r2.theme_id AND tb.band = r2.band
)
SELECT rule_id, op, band,
    CASE WHEN NOT found THEN NULL
         WHEN lo IS NULL AND hi IS NULL THEN 'screen'
         WHEN op = 'eq' THEN CASE
             WHEN lo IS NOT NULL AND hi IS NOT NULL THEN 'screen and (min-width: ' || lo || 'px) and (max-width: ' || hi || 'px)'
             WHEN lo IS NOT NULL THEN 'screen and (min-width: ' || lo || 'px)'
             ELSE 'screen and (max-width: ' || hi || 'px)' END
         WHEN op = 'gte' THEN CASE WHEN lo IS NULL THEN 'screen' ELSE 'screen and (min-width: ' || lo || 'px)' END
         WHEN op = 'lte' THEN CASE WHEN hi IS NULL THEN 'screen' ELSE 'screen and (max-width: ' || hi || 'px)' END
         WHEN op = 'gt' THEN CASE WHEN hi IS NULL THEN 'screen and (max-width: -1px)'
                                  ELSE 'screen and (min-width: ' || (hi + 1) || 'px)' END
         WHEN op = 'lt' THEN CASE WHEN lo IS NULL THEN 'screen and (max-width: -1px)'
                                  ELSE 'screen and (max-width: ' || (lo - 1) || 'px)' END
         ELSE CASE
             WHEN lo IS NOT NULL AND hi IS NOT NULL
                 THEN 'screen and (max-width: ' || (lo - 1) || 'px), screen and (min-width: ' || (hi + 1) || 'px)'
             WHEN lo IS NOT NULL THEN 'screen and (max-width: ' || (lo - 1) || 'px)'
             ELSE 'screen and (min-width: ' || (hi + 1) || 'px)' END
    END AS media
FROM j
), rules AS (
    SELECT r.rule_id, r.theme_id, m.media FROM style_rules r JOIN media m ON m.rule_id = r.rule_id
), parts AS (
    SELECT rule_id, unnest(string_split(media, ', ')) AS part FROM rules WHERE media IS NOT NULL
), bounds AS (
    SELECT rule_id,
           list_max(CAST(regexp_extract_all(part, 'min-width: (-?[0-9]+)px', 1) AS BIGINT[])) AS lo,
           list_min(CAST(regexp_extract_all(part, 'max-width: (-?[0-9]+)px', 1) AS BIGINT[])) AS hi
    FROM parts
), loads AS (
    SELECT DISTINCT ON (e.event_id) e.event_id, e.viewport_w, s.theme_id
    FROM ui_events e JOIN site_pages p ON p.page_id = e.page_id LEFT JOIN sites s ON s.site_id = p.site_id
    WHERE e.event_type = 'load' AND e.ts IS NOT NULL AND e.viewport_w IS NOT NULL
), tot AS (
    SELECT r.rule_id, count(l.event_id) AS loads FROM rules r LEFT JOIN loads l ON l.theme_id = r.theme_id GROUP BY r.rule_id
), hit AS (
    SELECT b.rule_id, count(DISTINCT l.event_id) AS matched
    FROM bounds b JOIN rules r ON r.rule_id = b.rule_id JOIN loads l ON l.theme_id = r.theme_id
    WHERE (b.lo IS NULL OR l.viewport_w >= b.lo) AND (b.hi IS NULL OR l.viewport_w <= b.hi)
    GROUP BY b.rule_id
)
SELECT tot.rule_id, tot.loads, coalesce(hit.matched, 0) AS matched,
       CASE WHEN tot.loads > 0 THEN coalesce(hit.matched, 0) / tot.loads END AS share
FROM tot LEFT JOIN hit ON hit.rule_id = tot.rule_id
