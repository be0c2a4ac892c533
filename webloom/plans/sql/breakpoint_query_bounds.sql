-- Each style rule's breakpoint query, its operator and band, and the @media condition its theme's bounds give.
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
