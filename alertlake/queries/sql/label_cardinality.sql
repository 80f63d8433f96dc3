-- Distinct label sets per day.
WITH labels AS (
    SELECT
        timezone('UTC', archived_at)::DATE AS archive_day,
        [
            CASE WHEN regexp_matches(text, '[^\s\v\x85\pZ]') THEN text ELSE '' END
            FOR text IN [
                string_split(source_path, '/')[-1],
                content_hash,
                alert_type,
                CASE WHEN regexp_matches(alert_level, '[^\s\v\x85\pZ]') THEN alert_level ELSE 'unknown' END,
                cccc
            ]
        ] AS label_set
    FROM archived_events
)
SELECT
    archive_day,
    count(*) AS event_count,
    count(DISTINCT label_set) AS label_sets,
    count(DISTINCT label_set[2:]) AS sets_without_filename,
    count(DISTINCT label_set[3:]) AS sets_without_filename_hash
FROM labels
GROUP BY archive_day
