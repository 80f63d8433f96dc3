-- Delivery state after the logged resends.
WITH resends AS (
    SELECT
        event_id,
        max(attempted_at) FILTER (succeeded) AS resent_at,
        last(
            CASE WHEN succeeded THEN '' ELSE coalesce(send_error, '') END
            ORDER BY attempted_at, succeeded, coalesce(send_error, '')
        ) AS last_error
    FROM send_attempts
    WHERE attempt_kind = 'resend'
    GROUP BY event_id
)
SELECT
    event_id,
    e.sent_syslog OR resent_at IS NOT NULL AS sent_syslog,
    coalesce(last_error, e.send_error) AS send_error,
    coalesce(resent_at, e.sent_at) AS sent_at
FROM archived_events e LEFT JOIN resends USING (event_id)
