-- How often each content hash recurs.
SELECT
    content_hash,
    count(*) AS event_count,
    count(DISTINCT (source_path, file_sha256)) AS file_count,
    count(*) FILTER (alert_level = 'critical') AS critical_events,
    min(archived_at) AS first_archived_at,
    max(archived_at) AS last_archived_at,
    first(event_id ORDER BY archived_at, event_id) AS first_event_id
FROM archived_events
WHERE content_hash <> ''
GROUP BY content_hash
