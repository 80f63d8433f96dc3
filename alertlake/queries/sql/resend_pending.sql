-- The state of the unsent events after one more try at a receiver that takes up to 1024 bytes.
SELECT
    event_id,
    strlen(event_json) <= 1024 AS sent_syslog,
    CASE WHEN strlen(event_json) <= 1024 THEN '' ELSE 'too long' END AS send_error,
    CASE WHEN strlen(event_json) <= 1024 THEN TIMESTAMPTZ '2025-03-15 00:00:00+00' ELSE e.sent_at END AS sent_at,
    label_block
FROM archived_events e JOIN ${label_blocks} USING (event_id)
WHERE NOT e.sent_syslog
