-- Each run's counters, from the logs.
WITH sends AS (
    SELECT
        run_id,
        count(*) FILTER (attempt_kind = 'first') AS events_new,
        count(*) FILTER (attempt_kind IN ('first', 'resend') AND succeeded) AS sent_ok,
        count(*) FILTER (attempt_kind IN ('first', 'resend') AND NOT succeeded) AS sent_err,
        count(*) FILTER (attempt_kind = 'replay' AND succeeded) AS replay_ok,
        count(*) FILTER (attempt_kind = 'replay' AND NOT succeeded) AS replay_err,
        count(DISTINCT (source_path, file_sha256)) FILTER (attempt_kind = 'first' AND source_path IS NOT NULL) AS files,
        max((epoch_us(attempted_at) - epoch_us(event_time)) // 1000) AS lag_ms
    FROM (SELECT DISTINCT * FROM send_attempts)
    LEFT JOIN (SELECT event_id, source_path, file_sha256 FROM archived_events) USING (event_id)
    LEFT JOIN ${event_times} USING (event_id)
    GROUP BY run_id
), removals AS (
    SELECT run_id, count(*) AS removed FROM (SELECT DISTINCT * FROM file_actions WHERE succeeded) GROUP BY run_id
)
SELECT
    run_id,
    deadman_token AS deadman,
    CASE WHEN run_error IS NULL THEN 'ok' ELSE 'error' END AS status,
    coalesce(run_error, '') AS error_text,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000 AS duration_ms,
    coalesce(events_new, 0) AS events_new,
    coalesce(sent_ok, 0) AS events_sent_ok,
    coalesce(sent_err, 0) AS events_sent_err,
    coalesce(replay_ok, 0) AS events_replay_ok,
    coalesce(replay_err, 0) AS events_replay_err,
    coalesce(files, 0) AS files_ingested,
    coalesce(removed, 0) AS files_deleted,
    greatest(lag_ms, 0) AS max_lag_ms
FROM run_log LEFT JOIN sends USING (run_id) LEFT JOIN removals USING (run_id)
WHERE ended_at IS NOT NULL AND regexp_matches(deadman_token, '[^\s\v\x85\pZ]')
