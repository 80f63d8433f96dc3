-- Each event's labels as a structured-data block.
WITH labels AS (
    SELECT
        event_id,
        unnest(range(10)) AS place,
        unnest([
            'job', 'service', 'env', 'site', 'cluster', 'filename', 'alert_type', 'alert_level', 'hash', 'cccc'
        ]) AS name,
        unnest([
            'ops',
            'alerts',
            (SELECT label_value FROM fixed_labels WHERE label_key = 'env'),
            (SELECT label_value FROM fixed_labels WHERE label_key = 'site'),
            (SELECT label_value FROM fixed_labels WHERE label_key = 'cluster'),
            string_split(source_path, '/')[-1],
            alert_type,
            CASE WHEN regexp_matches(alert_level, '[^\s\v\x85\pZ]') THEN alert_level ELSE 'unknown' END,
            content_hash,
            cccc
        ]) AS text
    FROM archived_events
)
SELECT
    event_id,
    '[cndp' || string_agg(
        ' ' || name || '="'
            || regexp_replace(regexp_replace(text, '([\\"\]])', '\\\1', 'g'), '[\r\n]', ' ', 'g') || '"',
        '' ORDER BY place
    ) || ']' AS label_block
FROM labels
WHERE regexp_matches(text, '[^\s\v\x85\pZ]')
GROUP BY event_id
