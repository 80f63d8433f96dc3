-- The first good version after each dead letter.
SELECT
    dead.event_id,
    dead.source_path,
    good.file_sha256 AS recovered_sha256,
    good.archived_at AS recovered_at,
    (epoch_us(good.archived_at) - epoch_us(dead.archived_at)) // 1000 AS wait_ms
FROM archived_events dead
LEFT JOIN archived_events good
    ON good.source_path = dead.source_path AND good.content_hash <> '' AND good.archived_at > dead.archived_at
WHERE dead.content_hash = ''
QUALIFY row_number() OVER (PARTITION BY dead.event_id ORDER BY good.archived_at, good.event_id) = 1
