-- The earliest copy of each event, with the delivery state of all its copies.
SELECT
    event_id,
    source_path,
    file_sha256,
    event_index,
    archived_at,
    count(*) OVER same_event AS copies,
    bool_or(e.sent_syslog) OVER same_event AS sent_syslog,
    min(CASE WHEN e.sent_syslog THEN e.sent_at END) OVER same_event AS sent_at
FROM archived_events e
WINDOW same_event AS (PARTITION BY source_path, file_sha256, event_index)
QUALIFY row_number() OVER (same_event ORDER BY archived_at, event_id) = 1
