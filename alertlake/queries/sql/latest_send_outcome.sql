-- Each event's tries and its latest outcome.
SELECT
    event_id,
    count(*) OVER same_event AS tries,
    count(*) FILTER (NOT succeeded) OVER same_event AS failures,
    attempted_at AS last_attempted_at,
    succeeded AS last_succeeded,
    CASE WHEN succeeded THEN '' ELSE coalesce(send_error, '') END AS last_error
FROM (SELECT DISTINCT * FROM send_attempts WHERE attempt_kind IN ('first', 'resend') AND event_id IS NOT NULL)
WINDOW same_event AS (PARTITION BY event_id)
QUALIFY row_number() OVER (same_event ORDER BY attempted_at DESC, succeeded DESC, send_error DESC NULLS LAST) = 1
