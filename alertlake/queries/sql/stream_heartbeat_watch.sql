-- Each collector's health at the check on 2025-03-10.
SELECT
    deadman_token,
    count(*) AS beats,
    count(run_error) AS failed_beats,
    max(ended_at) AS last_beat_at,
    last(CASE WHEN run_error IS NULL THEN 'ok' ELSE 'error' END ORDER BY ended_at, run_id) AS last_status,
    max(ended_at) FILTER (run_error IS NULL) AS last_ok_at,
    max(ended_at) < TIMESTAMPTZ '2025-03-09 23:50:00+00' AS is_silent
FROM run_log
WHERE ended_at IS NOT NULL AND regexp_matches(deadman_token, '[^\s\v\x85\pZ]')
GROUP BY deadman_token
