-- Events per ten minutes of event time, type and level.
SELECT
    to_timestamp(floor(epoch(coalesce(event_time, archived_at)) / 600) * 600) AS window_start,
    alert_type,
    CASE WHEN regexp_matches(alert_level, '[^\s\v\x85\pZ]') THEN alert_level ELSE 'unknown' END AS alert_level,
    count(*) AS event_count
FROM archived_events JOIN ${event_times} USING (event_id)
GROUP BY ALL
