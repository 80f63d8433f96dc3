-- Fully sent files that await removal, against the latest sighting of their path.
WITH latest AS (
    FROM alert_files QUALIFY row_number() OVER (PARTITION BY source_path ORDER BY seen_at DESC) = 1
)
SELECT DISTINCT
    source_path,
    file_sha256,
    CASE
        WHEN seen_at IS NULL THEN 'missing'
        WHEN NOT is_dir AND sha256(raw_bytes) = file_sha256 THEN 'delete'
        ELSE 'changed'
    END AS disposal,
    seen_at AS last_seen_at
FROM processed_files JOIN ${fully_sent_files} USING (source_path, file_sha256) LEFT JOIN latest USING (source_path)
WHERE NOT deleted
