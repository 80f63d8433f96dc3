-- Walk through each hash's events, remembering the last one that notified.
WITH RECURSIVE ordered AS (
    SELECT *, row_number() OVER (PARTITION BY content_hash ORDER BY archived_at, event_id) AS place
    FROM archived_events
    WHERE content_hash <> ''
), walk AS (
    SELECT content_hash, place, event_id, archived_at FROM ordered WHERE place = 1
    UNION ALL
    SELECT
        o.content_hash,
        o.place,
        CASE WHEN o.archived_at >= w.archived_at + INTERVAL 15 MINUTE THEN o.event_id ELSE w.event_id END,
        CASE WHEN o.archived_at >= w.archived_at + INTERVAL 15 MINUTE THEN o.archived_at ELSE w.archived_at END
    FROM walk w JOIN ordered o ON o.content_hash = w.content_hash AND o.place = w.place + 1
)
SELECT event_id, content_hash, archived_at, count(*) - 1 AS suppressed_events FROM walk GROUP BY ALL
