-- The events since 2025-01-15 without a successful try in their first ten minutes.
SELECT e.event_id, alert_type, archived_at + INTERVAL 10 MINUTE AS due_at, count(attempted_at) AS failed_tries
FROM archived_events e
LEFT JOIN (SELECT DISTINCT * FROM send_attempts WHERE attempt_kind IN ('first', 'resend')) t
    ON t.event_id = e.event_id AND attempted_at BETWEEN archived_at AND archived_at + INTERVAL 10 MINUTE
WHERE archived_at >= TIMESTAMPTZ '2025-01-15 00:00:00+00'
GROUP BY e.event_id, alert_type, archived_at
HAVING count(*) FILTER (succeeded) = 0
