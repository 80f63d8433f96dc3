-- The events still undelivered at the end of each day.
WITH days AS (
    SELECT timezone('UTC', archived_at)::DATE AS archive_day, count(*) AS event_count FROM archived_events GROUP BY ALL
), ends AS (
    SELECT *, timezone('UTC', (archive_day + 1)::TIMESTAMP) AS midnight FROM days
)
SELECT archive_day, event_count, count(event_id) AS backlog, min(archived_at) AS oldest_archived_at
FROM ends LEFT JOIN ${delivery_times} ON archived_at < midnight AND (delivered_at IS NULL OR delivered_at >= midnight)
GROUP BY ALL
