-- The events between each typed replay start and the start of its run.
WITH typed AS (
    SELECT *, regexp_replace(replay_from, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text FROM run_log
), requests AS (
    SELECT
        run_id,
        started_at,
        CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(text AS TIMESTAMPTZ)
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN timezone('Asia/Shanghai', try_cast(text AS TIMESTAMP))
        END AS from_time
    FROM typed
    WHERE text <> ''
)
SELECT
    run_id,
    from_time,
    CASE WHEN from_time IS NOT NULL THEN (
        SELECT count(*) FROM archived_events WHERE archived_at BETWEEN from_time AND started_at
    ) END AS event_count
FROM requests
