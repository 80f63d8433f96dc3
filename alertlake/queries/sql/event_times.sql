-- The first time field of each event that parses.
WITH candidates AS (
    SELECT
        event_id,
        time_key,
        priority,
        json_type(event_json, '$.' || time_key) AS json_kind,
        regexp_replace(event_json ->> ('$.' || time_key), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text
    FROM archived_events, unnest([
        'time', 'timestamp', 'ts', 'occur_time', 'occurTime', 'created_at', 'createdAt', 'alert_time', 'alertTime'
    ]) WITH ORDINALITY AS keys(time_key, priority)
    WHERE json_valid(event_json)
), parsed AS (
    SELECT
        *,
        json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(text AS DOUBLE) >= 1 AS is_unix_time,
        CASE
            WHEN is_unix_time AND try_cast(text AS DOUBLE) < 253402300800 THEN to_timestamp(floor(text::DOUBLE))
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(text AS TIMESTAMPTZ)
            WHEN regexp_full_match(text, '\d{4}(-\d\d-|/\d\d/)\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN timezone('Asia/Shanghai', try_cast(text AS TIMESTAMP))
        END AS event_time
    FROM candidates
), firsts AS (
    FROM parsed
    WHERE is_unix_time OR event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY priority) = 1
)
SELECT event_id, time_key, event_time FROM archived_events LEFT JOIN firsts USING (event_id)
