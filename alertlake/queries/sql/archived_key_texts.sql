-- The archived events that aren't dead letters, with the text that identifies their alert.
SELECT
    *,
    CASE
        WHEN NOT json_valid(event_json) THEN event_json
        WHEN json_type(event_json, '$.detail') = 'VARCHAR' THEN event_json ->> '$.detail'
        WHEN json_type(event_json, '$.description') = 'VARCHAR' THEN event_json ->> '$.description'
        ELSE event_json
    END AS key_text
FROM archived_events
WHERE content_hash <> ''
