-- Per UTC arrival date: rows, repeated rows, rows without ts, late events (over an hour) and the largest lateness.
WITH e AS (
    SELECT epoch_us(received_at) // 86400000000 AS d, event_id, ts,
           epoch_us(received_at) - epoch_us(ts) AS lateness
    FROM ui_events
), per AS (
    SELECT d, event_id, count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS nn, max(lateness) AS lateness
    FROM e GROUP BY d, event_id
)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS arrival_date, sum(n) AS rows, sum(n - 1) AS repeats,
       sum(nn) AS null_ts, count(*) FILTER (WHERE lateness > 3600000000) AS late, max(lateness) AS max_lateness_us
FROM per GROUP BY d
