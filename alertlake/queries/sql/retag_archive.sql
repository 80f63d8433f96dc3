-- The events to which the current codes give another tag.
WITH codes AS (
    SELECT code_no, upper(regexp_replace(code_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS code FROM tag_codes
), texts AS (
    SELECT event_id, cccc, upper(key_text) AS text FROM ${archived_key_texts}
)
SELECT event_id, cccc AS old_cccc, coalesce(arg_min(code, code_no), 'none') AS new_cccc
FROM texts LEFT JOIN codes ON code <> '' AND contains(text, code)
GROUP BY event_id, cccc
HAVING new_cccc IS DISTINCT FROM cccc
