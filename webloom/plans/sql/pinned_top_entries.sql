-- The first three entries of every list after pinned entries move to the top.
WITH o AS (
    SELECT entry_id, list_id, title, coalesce(pinned, false) AS pinned,
           CAST(row_number() OVER (
               PARTITION BY list_id
               ORDER BY coalesce(pinned, false) DESC,
                        CASE WHEN coalesce(pinned, false) THEN pos END DESC,
                        CASE WHEN coalesce(pinned, false) THEN entry_id END DESC,
                        pos, entry_id) AS INTEGER) AS new_pos
    FROM shelf_entries
)
SELECT list_id, new_pos, entry_id, title, pinned FROM o WHERE new_pos <= 3
