-- Failed first sends and resends by their error.
WITH tries AS (
    SELECT
        *,
        coalesce(send_error, '') AS reason,
        bool_or(succeeded) OVER (PARTITION BY event_id) AS delivered,
        count(*) OVER (PARTITION BY event_id, succeeded, reason) AS same_failures
    FROM (SELECT DISTINCT * FROM send_attempts WHERE attempt_kind IN ('first', 'resend') AND event_id IS NOT NULL)
)
SELECT
    reason AS send_error,
    count(*) AS failed_tries,
    count(DISTINCT event_id) AS events_hit,
    count(DISTINCT event_id) FILTER (NOT delivered) AS events_undelivered,
    max(same_failures) AS most_tries,
    max(attempted_at) AS last_failed_at
FROM tries
WHERE NOT succeeded
GROUP BY reason
