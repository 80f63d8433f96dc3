-- Delivery progress of the unfinished files.
SELECT
    file_id,
    count(*) AS total_events,
    count(*) FILTER (sent_syslog) AS sent_events,
    total_events = sent_events AS is_complete,
    min(event_id) FILTER (NOT sent_syslog) AS blocking_event_id,
    first(send_error ORDER BY event_id) FILTER (NOT sent_syslog) AS blocking_error
FROM processed_files JOIN archived_events USING (source_path, file_sha256)
WHERE NOT all_sent OR NOT deleted
GROUP BY file_id
