-- Series of minutes without a successful send.
WITH tries AS (
    SELECT DISTINCT *, floor(epoch(attempted_at) / 60) AS minute_no FROM send_attempts
), minutes AS (
    SELECT minute_no, bool_or(succeeded) AS good, sum(bool_or(succeeded)::INT) OVER (ORDER BY minute_no) AS good_so_far
    FROM tries
    GROUP BY minute_no
), outages AS (
    SELECT
        min(attempted_at) AS first_failed_at,
        max(attempted_at) AS last_failed_at,
        count(*) AS failed_tries,
        count(DISTINCT event_id) AS events_affected
    FROM tries JOIN minutes USING (minute_no)
    WHERE NOT good
    GROUP BY good_so_far
)
SELECT
    first_failed_at,
    last_failed_at,
    (SELECT min(attempted_at) FROM tries WHERE succeeded AND attempted_at > last_failed_at) AS recovered_at,
    failed_tries,
    events_affected
FROM outages
