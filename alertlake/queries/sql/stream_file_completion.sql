-- The files all of whose events the log shows as delivered.
SELECT source_path, file_sha256, count(*) AS event_count, max(delivered_at) AS completed_at
FROM archived_events
LEFT JOIN (
    SELECT event_id, min(attempted_at) AS delivered_at
    FROM send_attempts
    WHERE succeeded AND attempt_kind IN ('first', 'resend')
    GROUP BY event_id
) USING (event_id)
GROUP BY source_path, file_sha256
HAVING count(delivered_at) = count(*)
