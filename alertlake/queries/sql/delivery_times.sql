-- Each archived event with the earliest delivery that archive or log knows of.
SELECT event_id, alert_type, archived_at, least(sent_at, logged_at) AS delivered_at
FROM archived_events
LEFT JOIN (
    SELECT event_id, min(attempted_at) AS logged_at
    FROM send_attempts
    WHERE succeeded AND attempt_kind IN ('first', 'resend')
    GROUP BY event_id
) USING (event_id)
