-- Each event's delivery state from the log.
SELECT
    event_id,
    bool_or(succeeded) AS sent_syslog,
    min(attempted_at) FILTER (succeeded) AS sent_at,
    max(attempted_at) AS last_attempted_at,
    CASE WHEN bool_or(succeeded) THEN '' ELSE last(reason ORDER BY attempted_at, reason) END AS send_error
FROM (SELECT *, coalesce(send_error, '') AS reason FROM send_attempts)
WHERE attempt_kind IN ('first', 'resend') AND event_id IS NOT NULL
GROUP BY event_id
