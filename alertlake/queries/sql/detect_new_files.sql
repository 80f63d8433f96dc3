-- Each file version compared with the ledger.
WITH versions AS (
    SELECT source_path, sha256(raw_bytes) AS file_sha256, min(seen_at) AS first_seen_at
    FROM alert_files
    WHERE NOT is_dir AND octet_length(raw_bytes) > 0
    GROUP BY ALL
), states AS (
    SELECT
        *,
        CASE
            WHEN EXISTS (FROM processed_files p WHERE p.source_path = v.source_path AND p.file_sha256 = v.file_sha256)
                THEN 'processed'
            WHEN source_path IN (SELECT source_path FROM processed_files) THEN 'rewritten'
            WHEN file_sha256 IN (SELECT file_sha256 FROM processed_files) THEN 'copy'
            ELSE 'new'
        END AS file_state
    FROM versions v
)
SELECT *, file_state <> 'processed' AS needs_ingest FROM states
