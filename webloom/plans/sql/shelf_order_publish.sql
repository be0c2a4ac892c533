-- Pinned entries first in reverse list order, then the rest in list order, numbered from 1 per list.
SELECT entry_id, list_id, pos, coalesce(pinned, false) AS pinned,
       CAST(row_number() OVER (
           PARTITION BY list_id
           ORDER BY coalesce(pinned, false) DESC,
                    CASE WHEN coalesce(pinned, false) THEN pos END DESC,
                    CASE WHEN coalesce(pinned, false) THEN entry_id END DESC,
                    pos, entry_id) AS INTEGER) AS new_pos
FROM shelf_entries
