-- The events that were delivered more than once.
SELECT
    source_path,
    file_sha256,
    event_index,
    count(*) AS deliveries,
    count(*) FILTER (attempt_kind = 'replay') AS replay_deliveries,
    count(DISTINCT event_id) AS archive_copies,
    min(attempted_at) AS first_delivered_at,
    max(attempted_at) AS last_delivered_at
FROM (SELECT DISTINCT * FROM send_attempts WHERE succeeded) JOIN archived_events USING (event_id)
GROUP BY source_path, file_sha256, event_index
HAVING deliveries > 1
