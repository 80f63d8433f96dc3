-- The 24-digit hash of the events whose stored hash has another length.
WITH stripped AS (
    SELECT
        event_id,
        content_hash AS old_hash,
        key_text
            .regexp_replace('\d{4}-\d\d-\d\d \d\d:\d\d:\d\d', '', 'g')
            .regexp_replace('\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d', '', 'g')
            .regexp_replace('\d{4}-\d\d-\d\dT\d\d:\d\d', '', 'g')
            .regexp_replace('\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3,6}', '', 'g')
            .regexp_replace('\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3,6}', '', 'g')
            .regexp_replace('\d{4}\.\d\d\.\d\dT\d\d:\d\d:\d\d(\.\d{3,6})?', '', 'g')
            .regexp_replace('\d{4}/\d\d/\d\d \d\d:\d\d', '', 'g')
            .regexp_replace('\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?', '', 'g')
            .regexp_replace('[\s\v\x85\pZ]+', ' ', 'g') AS text
    FROM ${archived_key_texts}
    WHERE length(content_hash) <> 24
)
SELECT
    event_id,
    old_hash,
    sha256(trim(text))[:24] AS new_hash,
    starts_with(new_hash, old_hash) OR starts_with(old_hash, new_hash) AS consistent
FROM stripped
