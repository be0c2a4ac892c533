-- Pairs of bands of one theme whose ranges share a whole width, with the shared range (null where open).
WITH tb AS (SELECT DISTINCT theme_id, band, lo, hi FROM theme_breakpoints),
p AS (
    SELECT a.theme_id, a.band AS band_a, b.band AS band_b,
           CASE WHEN a.lo IS NULL THEN b.lo WHEN b.lo IS NULL THEN a.lo ELSE greatest(a.lo, b.lo) END AS from_w,
           CASE WHEN a.hi IS NULL THEN b.hi WHEN b.hi IS NULL THEN a.hi ELSE least(a.hi, b.hi) END AS to_w
    FROM tb a JOIN tb b ON a.theme_id = b.theme_id AND a.band < b.band
)
SELECT * FROM p WHERE from_w IS NULL OR to_w IS NULL OR from_w <= to_w
