-- The digests that the ledger has under several paths.
SELECT
    file_sha256,
    count(DISTINCT source_path) AS path_count,
    count(*) AS ledger_rows,
    min(source_path) FILTER (place = 1) AS first_path,
    min(processed_at) AS first_processed_at,
    sum(size_bytes) FILTER (place > 1)::BIGINT AS redundant_bytes
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_sha256 ORDER BY processed_at, file_id) AS place
    FROM processed_files
)
GROUP BY file_sha256
HAVING path_count > 1
