-- Latest usable fetch per url (ties to the larger page id) with the number of usable fetches.
WITH u AS (
    SELECT * FROM site_pages
    WHERE http_status = 200 AND html IS NOT NULL AND NOT regexp_full_match(html, '\s*')
      AND starts_with(lower(content_type), 'text/html')
), r AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM u
)
SELECT url, page_id, site_id, fetched_at, n_fetches FROM r WHERE rn = 1
